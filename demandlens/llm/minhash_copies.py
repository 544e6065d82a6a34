"""Near copies by HyperMinHash: small registers choose, and then rule out, the pairs whose full sets are compared."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.common import WordHashes, mixed, table, window_hashes
from demandlens.llm.components import components
from demandlens.sources.workspace import staged

#: Buckets of a sketch, and the bits that each keeps of its least hash behind the leading zeros.
BUCKETS, MANTISSA = 256, 10
#: Zeros that are told apart; a set would need 2^40 shingles to have more.
ZEROS = 40
#: Most bands of a sketch, so that each has at least five buckets.
BANDS = 51
#: The chance to miss a link of exactly the smallest similarity.
MISS = 1e-9
#: Shingles that one task compares at once; what meets beyond that is split into parts.
PART = 4_000_000
#: Standard deviations by which an estimate may be too low before a pair is ruled out.
DOUBT = 7


def shingles(text: bytes, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words, the whole sequence if it is shorter, none without words."""
    words = text.lower().split()  # of bytes: lower-cases A-Z only, splits at ASCII white space only
    return np.unique(window_hashes(hashes.of(words), min(width, len(words)))) if words else np.empty(0, np.uint64)


def sketch(found: np.ndarray) -> np.ndarray:
    """Per bucket the least hash as leading zeros (upper bits, from 1) and mantissa; 0 where no hash fell."""
    registers = np.zeros(BUCKETS, np.uint16)
    hashes = np.sort(mixed(found ^ np.uint64(0x5851F42D4C957F2D)))
    bucket = (hashes >> np.uint64(56)).astype(np.int64)  # 256 buckets by the first byte, which the sort put in order
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    least = (hashes[first] << np.uint64(8)) | np.uint64(1)
    zeros = 63 - np.floor(np.log2((least >> np.uint64(11)).astype(np.float64) + 0.5)).astype(np.int64) - 11
    zeros = np.clip(zeros, 0, ZEROS)
    mantissa = (least << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA)
    registers[bucket[first]] = ((zeros + 1) << MANTISSA).astype(np.uint16) | mantissa.astype(np.uint16)
    return registers


def band_count(scheme: int, percent: int) -> int:
    """Bands that sets of scheme ``scheme`` need; 0 if sets so small are only similar enough when they are equal.

    Two sets differ in a known number of shingles at most, which spoil one band
    each.  There are just enough bands that the shared shingles hardly ever fall
    into those alone.  Few bands hold several shingles each, so texts that only
    share a stock phrase don't meet.
    """
    share = percent / 100
    smallest, largest = (share ** -(scheme + k) for k in (-1, 1))
    union = 2 * largest / (1 + share)
    differing = int(union * (1 - share) + 1e-6)
    shared = max(1, math.ceil(smallest) - differing)
    return min(BANDS, math.ceil(differing * MISS ** (-1 / shared))) if differing else 0


def band_keys(registers: np.ndarray, size: int, percent: int) -> list[int]:
    """Keys of the bands; sets that are similar enough share a scheme of bands and, but for a tiny chance, a key.

    A set takes part in the scheme of its size and of the next, as sizes of similar
    sets differ by one step at most.
    """
    keys, own = [], int(math.log(size) / -math.log(percent / 100) + 1e-9)
    spots = mixed(registers.astype(np.uint64) + (np.arange(BUCKETS, dtype=np.uint64) << np.uint64(16)))
    spots = np.where(registers, spots, np.uint64(0))
    for scheme in (own, own + 1):
        if bands := band_count(scheme, percent):
            sums = np.add.reduceat(spots, np.arange(bands) * BUCKETS // bands)
            keys += mixed(sums[sums > 0] + np.uint64(scheme)).view(np.int64).tolist()
    return keys


class Estimates:
    """Jaccard similarities of one set with many, from their registers."""

    def __init__(self, sketches: np.ndarray, sizes: np.ndarray):
        self.sketches, self.used = sketches, sketches > 0
        # The chance that the least of size / BUCKETS hashes has each number of leading zeros.
        over = 2.0 ** -np.arange(ZEROS + 2)
        beyond = np.exp(np.log1p(-np.minimum(over, 1 - 1e-12))[None, :] * sizes[:, None] / BUCKETS)
        self.zeros = np.diff(beyond, axis=1)

    def possible(self, i: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Those of ``others`` whose similarity to set ``i`` may reach ``percent``, the most similar first.

        Registers that agree by chance are taken off: the expected number follows
        from both sizes.
        """
        equal = ((self.sketches[others] == self.sketches[i]) & self.used[i]).sum(1)
        used = (self.used[others] | self.used[i]).sum(1)
        chance = BUCKETS * (self.zeros[others] @ self.zeros[i]) / (1 << MANTISSA)
        similar = np.maximum(equal - chance, 0) / np.maximum(used, 1)
        share = percent / 100
        keep = similar >= share - DOUBT * np.sqrt(share * (1 - share) / np.maximum(used, 1))
        return others[keep][np.argsort(-similar[keep], kind="stable")]


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first that links connect it to; every link is confirmed on the full sets."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    estimates = Estimates(np.stack([sketch(s) for s in sets]), sizes)
    group = np.arange(len(sets))

    def confirm(i: int, others: np.ndarray) -> None:
        fits = (100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i]))
        for j in estimates.possible(i, others[fits], percent).tolist():
            if group[i] != group[j]:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    a, b = sorted((group[i], group[j]))
                    group[group == b] = a

    confirm(0, np.arange(1, len(sets)))
    for i in np.flatnonzero(group).tolist():  # what the first set doesn't reach is compared with all that is still apart
        confirm(i, np.flatnonzero(group != group[i]))
    return group


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80, part: int = PART) -> DataFrame:
    """Groups of texts connected by links: two texts link if 100 * shared >= percent * all of their distinct word shingles.

    Every text is sketched in 256 registers.  Texts with equal sets are reduced to
    one.  Others meet if all registers of a band agree, at the smallest id of that
    bucket.  Among those that meet, the estimate from their registers rules out most
    pairs; the rest is confirmed on the full sets, unless links connect it already.

    Where very many texts meet at one id, they are split into parts, each with that
    text.  Texts that don't link to it then meet again bucket by bucket.

    Words are split at ASCII white space and A-Z is lower-cased.  Null, empty and
    blank texts have no shingles and link with nothing.  Ids must be integers; rows
    that repeat an id with one text get the same result.  Other columns are not read.

    Returns doc_id, n_shingles, component_id (the smallest id of the group) and
    kept (whether it is the document's own).
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, firsts, seconds, keys = [], [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), width, hashes)
                sizes.append(len(found))
                firsts.append(int(found.sum(dtype=np.uint64).view(np.int64)))
                seconds.append(int(mixed(found + np.uint64(3)).sum(dtype=np.uint64).view(np.int64)))
                keys.append(band_keys(sketch(found), len(found), percent) if len(found) > 1 else [])
            columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, firsts, seconds)), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "keys"])

    sets = staged(texts.mapInArrow(describe, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    first = staged(sets.filter("n_shingles > 0").groupBy(*same).agg(F.min_by("keys", "doc_id").alias("keys"), F.min("doc_id").alias("doc_id")), "first_sketches")
    keys = first.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    buckets = staged(keys.groupBy("key").agg(F.min("doc_id").alias("centre"), F.count("*").alias("n")).filter("n > 1").drop("n"), "sketch_buckets")
    places = staged(keys.join(buckets, "key"), "sketch_places")

    def connect(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
        hashes = WordHashes()
        group["linked"] = group["doc_id"].to_numpy()[linked([shingles(t, width, hashes) for t in group["text"]], percent)]
        return group[["place", "doc_id", "linked"]]

    def compare(met: DataFrame) -> DataFrame:
        """Connect the documents of each place (place, doc_id, n_shingles, everywhere); those marked go to all parts of it."""
        parts = met.groupBy("place").agg(F.ceil(F.sum("n_shingles") / part).cast("int").alias("parts"))
        own = F.array(F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
        spread = F.when(F.col("everywhere"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(own)
        met = met.join(parts, "place").select("place", "doc_id", "parts", F.explode(spread).alias("part"))
        # What meets grows with the corpus, so neither side may be broadcast.
        sent = texts.join(staged(met, "sketch_parts").hint("merge"), "doc_id")
        found = sent.select("place", "part", "doc_id", "text").groupBy("place", "part").applyInPandas(connect, "place long, doc_id long, linked long")
        return staged(found, "sketch_links")

    met = places.select(F.col("centre").alias("place"), "doc_id", "n_shingles").distinct().withColumn("everywhere", F.expr("doc_id = place"))
    links = compare(met)
    large = met.groupBy("place").agg(F.sum("n_shingles").alias("n")).filter(F.col("n") > part)
    apart = links.join(large, "place", "left_semi").filter("linked <> place").select(F.col("place").alias("centre"), "doc_id").distinct()
    if not apart.isEmpty():
        apart = staged(apart, "sketches_apart")
        marked = places.join(apart.withColumn("everywhere", F.lit(True)), ["centre", "doc_id"], "left").fillna(False, ["everywhere"])
        again = marked.join(marked.filter("everywhere").select("key").distinct(), "key", "left_semi")
        links = links.unionByName(compare(again.select(F.col("key").alias("place"), "doc_id", "n_shingles", "everywhere")))

    groups = components(links.select(F.col("doc_id").alias("a"), F.col("linked").alias("b")))
    roots = first.drop("keys").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    roots = staged(roots.select(*same, F.coalesce("root", "doc_id").alias("root")), "sketch_roots")
    found = sets.join(roots, same, "left").select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_copies(table(spark, tables_dir, "documents"), width=3, percent=85)

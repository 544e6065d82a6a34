"""N-gram Jaccard join: signature trees over groups of documents that share minimum hashes."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.blocks import block_rows, in_blocks
from demandlens.llm.common import WordHashes, mixed, table, window_hashes
from demandlens.llm.components import components
from demandlens.sources.workspace import staged

#: Minimum hashes in one band; two documents meet if all hashes of any band agree.
BAND = 4
#: The chance to miss a link of exactly the smallest similarity.
MISS = 1e-12
#: Shingles that one task compares at once; what meets at one centre is split into groups of about this size.
GROUP = 4_000_000
LEAF, BITS = 16, 2048


def shingle_set(text: bytes, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; the whole sequence if it is shorter; none without words."""
    words = text.lower().split()  # of bytes: lower-cases A-Z only, splits at ASCII white space only
    return np.unique(window_hashes(hashes.of(words), min(width, len(words)))) if words else np.empty(0, np.uint64)


def band_keys(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One key per band of minimum hashes."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[i : i + 1024, None] * factors).min(0), out=least)
    keys = np.zeros(len(factors) // BAND, np.uint64)
    for part in mixed(least).reshape(-1, BAND).T:
        keys = mixed(keys * np.uint64(31) + part)
    return keys.view(np.int64)


class Tree:
    """Signature tree: leaves hold a few sets of similar size and content, nodes the OR of their bitmaps and the range of sizes."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        bits = np.zeros((len(sets), BITS), bool)
        for i, s in enumerate(sets):
            bits[i, s % np.uint64(BITS)] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        # Tokens of a set beyond its bits: that many shared tokens may hide behind shared bits.
        spare = self.sizes - bits.sum(1)
        first = np.fromiter((int(s[0]) for s in sets), np.uint64, len(sets))
        self.order = np.lexsort((self.sizes, first))
        starts = np.arange(0, len(sets), LEAF)
        at = self.order
        level = (np.bitwise_or.reduceat(bitmaps[at], starts), np.minimum.reduceat(self.sizes[at], starts), np.maximum.reduceat(self.sizes[at], starts), np.maximum.reduceat(spare[at], starts))
        self.levels = [(bitmaps[at], self.sizes[at], self.sizes[at], spare[at]), level]
        while len(level[0]) > 1:
            starts = np.arange(0, len(level[0]), 2)
            level = tuple(f.reduceat(x, starts) for f, x in zip((np.bitwise_or, np.minimum, np.maximum, np.maximum), level, strict=True))
            self.levels.append(level)

    def possible(self, depth: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which pairs of nodes may hold sets that are similar enough, by sizes and by the most tokens they can share."""
        bitmaps, low, high, spare = self.levels[depth]
        shared = np.bitwise_count(bitmaps[a] & bitmaps[b]).sum(1).astype(np.int64) + np.minimum(spare[a], spare[b])
        sizes = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
        return sizes & ((100 + percent) * shared >= percent * (low[a] + low[b]))

    def pairs(self, percent: int, group: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of sets that the tree can't rule out, nodes before their children.  Pairs already in one group are left out."""
        depth = len(self.levels) - 1
        todo = [(depth, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while todo:
            depth, a, b = todo.pop()
            keep = self.possible(depth, a, b, percent)
            a, b = a[keep], b[keep]
            if not depth:
                a, b = self.order[a], self.order[b]
                for i, j in zip(a.tolist(), b.tolist(), strict=True):
                    if group[i] != group[j]:
                        yield i, j
                continue
            fan, below = LEAF if depth == 1 else 2, len(self.levels[depth - 1][0])
            step = np.arange(fan)
            for at in range(0, len(a), 4096):
                left = (a[at : at + 4096, None, None] * fan + step[:, None] + 0 * step).ravel()
                right = (b[at : at + 4096, None, None] * fan + step + 0 * step[:, None]).ravel()
                real = (left < below) & (right < below) & (left < right if depth == 1 else left <= right)
                left, right = left[real], right[real]
                if depth == 1:
                    real = group[self.order[left]] != group[self.order[right]]
                    left, right = left[real], right[real]
                todo.append((depth - 1, left, right))


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first set that it is connected to by links."""
    group = np.arange(len(sets))

    def link(i: int, j: int) -> None:
        a, b = sets[i], sets[j]
        small, large = min(len(a), len(b)), max(len(a), len(b))
        if 100 * small < percent * large:
            return
        both = len(np.intersect1d(a, b, assume_unique=True))
        if 100 * both >= percent * (len(a) + len(b) - both):
            x, y = sorted((group[i], group[j]))
            group[group == y] = x

    for j in range(1, len(sets)):  # most groups are copies of their first document: then nothing is left for the tree
        link(0, j)
    if group.any():
        for i, j in Tree(sets).pairs(percent, group):
            if group[i] != group[j]:
                link(i, j)
    return group


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts connected by links: two texts link if 100 * shared >= percent * all of their distinct word shingles.

    Texts with equal sets are first reduced to one.  Others can only link if they
    agree in a band of minimum hashes (a link at the threshold is missed with a
    chance of 1e-12).  Within a bucket, documents meet at its smallest id, their
    centre.  All documents of a centre are then compared exactly: a signature tree
    rules out pairs by sizes and bitmaps, and pairs that are already connected are
    skipped, so that thousands of near copies cost one comparison each.

    What meets at a centre with very many documents is split into groups, each with
    the centre itself; documents that do not connect to it are compared with all
    groups.  Texts stay in place and only sets of documents that meet are shuffled.

    Words are split at ASCII white space and A-Z is lower-cased.  Null, empty and
    blank texts have no shingles and link with nothing.  Ids must be integers and
    unique; rows that repeat an id are returned once each with the same group.

    Returns doc_id, n_shingles and component_id (the smallest id of the group).
    """
    bands = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND))
    factors = np.random.default_rng(1).integers(0, 1 << 63, bands * BAND, np.uint64) * np.uint64(2) + np.uint64(1)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    _, blocks = in_blocks(texts)
    count = max(1, blocks.count())

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for path, part in batch.itertuples(index=False):
                table = block_rows(path, part)
                rows = []
                for doc, text in zip(table["doc_id"].to_pylist(), table["text"], strict=True):
                    s = shingle_set(text.as_py(), width, hashes)
                    total = s.sum(dtype=np.uint64), mixed(s + np.uint64(3)).sum(dtype=np.uint64)
                    rows.append((path, part, doc, len(s), *(int(t.view(np.int64)) for t in total), band_keys(s, factors) if len(s) > 1 else np.empty(0, np.int64)))
                yield pd.DataFrame(rows, columns=["path", "part", "doc_id", "n_shingles", "set_a", "set_b", "bands"]).astype({"doc_id": "Int64"})

    sets = blocks.repartition(count).mapInPandas(describe, "path string, part int, doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")
    sets = staged(sets, "sets")
    same = ["n_shingles", "set_a", "set_b"]
    first = staged(sets.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")), "first_of_equal_sets")

    ones = sets.join(first.select("first_id").withColumnRenamed("first_id", "doc_id"), "doc_id", "left_semi")
    keys = staged(ones.select("doc_id", F.posexplode("bands").alias("band", "key")), "band_keys")
    buckets = keys.groupBy("band", "key").agg(F.min("doc_id").alias("centre"), F.count("*").alias("n")).filter("n > 1").drop("n")
    met = keys.join(staged(buckets, "buckets"), ["band", "key"]).select("centre", "doc_id").distinct()
    met = staged(met.join(sets.select("doc_id", "path", "part", "n_shingles").distinct(), "doc_id"), "met")
    sizes = met.groupBy("centre").agg(F.ceil(F.sum("n_shingles") / GROUP).cast("int").alias("groups"))
    met = staged(met.join(sizes, "centre"), "met_groups")

    def compare(members: DataFrame) -> DataFrame:
        """Connect documents (path, part, doc_id, centre, group) within each group; the result has the first document of each connection."""
        members = members.groupBy("path", "part").agg(F.collect_list(F.struct("doc_id", "centre", "group")).alias("members"))
        members = staged(members, "members")

        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            hashes = WordHashes()
            for batch in batches:
                for path, part, members in batch.itertuples(index=False):
                    places = defaultdict(list)
                    for m in members:
                        places[m["doc_id"]].append((m["centre"], m["group"]))
                    table, rows = block_rows(path, part), []
                    for doc, text in zip(table["doc_id"].to_pylist(), table["text"], strict=True):
                        if doc in places:
                            packed = shingle_set(text.as_py(), width, hashes).tobytes()
                            rows += [(*place, doc, packed) for place in places[doc]]
                        if len(rows) > 500:
                            yield pd.DataFrame(rows, columns=["centre", "group", "doc_id", "shingles"])
                            rows = []
                    yield pd.DataFrame(rows, columns=["centre", "group", "doc_id", "shingles"])

        def connect(group: pd.DataFrame) -> pd.DataFrame:
            group = group.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
            group["linked"] = group["doc_id"].to_numpy()[linked([np.frombuffer(s, np.uint64) for s in group["shingles"]], percent)]
            return group[["centre", "doc_id", "linked"]]

        sent = members.repartition(count).mapInPandas(send, "centre long, group int, doc_id long, shingles binary")
        return staged(sent.groupBy("centre", "group").applyInPandas(connect, "centre long, doc_id long, linked long"), "links")

    place, group = ["path", "part", "doc_id", "centre"], F.pmod(F.xxhash64("doc_id"), F.col("groups")).cast("int")
    every = F.sequence(F.lit(0), F.col("groups") - 1)
    own = F.when(F.col("doc_id") == F.col("centre"), every).otherwise(F.array(group))
    links = compare(met.select(*place, F.explode(own).alias("group")))
    split = met.filter("groups > 1")
    if not split.isEmpty():
        apart = split.join(links.filter("linked <> centre").select("centre", "doc_id").distinct(), ["centre", "doc_id"]).select(*place, F.explode(every).alias("group"))
        apart = staged(apart, "apart")
        around = split.join(apart.select("centre").distinct(), "centre").select(*place, group.alias("group"))
        links = links.unionByName(compare(apart.union(around).distinct()))

    groups = components(links.select(F.col("doc_id").alias("a"), F.col("linked").alias("b")))
    roots = staged(first.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(*same, F.coalesce("root", "first_id").alias("root")), "set_roots")
    return sets.join(roots, same, "left").select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word shingles."""
    return similar_documents(table(spark, tables_dir, "documents"), width=4, percent=85)

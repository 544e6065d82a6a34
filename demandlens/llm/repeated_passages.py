"""Removal of passages that occur more than once in a corpus, found with a compressed full-text index per shard."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.blocks import block_rows, in_blocks
from demandlens.llm.common import FACTOR, WordHashes, mixed, table, window_hashes
from demandlens.llm.word_index import WordIndex
from demandlens.sources.workspace import staged

#: Words of the sequences that anchor a window.
GRAM = 8
#: Words in the index of one shard.
SHARD = 4_000_000
#: Bits of the table of frequent sequences, and documents sampled to fill it.  They only balance the shards.
TABLE_BITS, SAMPLE = 1 << 23, 20_000
LONGEST_RUN = 256
TOP, PLACES = np.uint64(1 << 63), np.uint64(127)


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    size, out = 1, x
    while 2 * size <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    rest = width - size
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def anchors(words: np.ndarray, width: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``width`` words the least of its short sequences, and whether it stands there more than once.

    Equal windows have equal anchors.  Frequent sequences come last in the order:
    a window that holds anything rare is anchored there, so those anchored in a
    frequent passage lie fully inside it.
    """
    grams = window_hashes(words, GRAM)
    place = grams % np.uint64(TABLE_BITS)
    often = frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1
    keys = np.where(often, grams | TOP, grams & ~TOP) & ~PLACES
    place = np.arange(len(keys), dtype=np.uint64) & PLACES
    left, right = sliding_least(keys | place, width - GRAM + 1), sliding_least(keys | (PLACES - place), width - GRAM + 1)
    return left & ~PLACES, left & PLACES != PLACES - (right & PLACES)


class Runs(NamedTuple):
    """Neighbouring windows of a block with the same anchor; equal runs share one number."""

    anchor: np.ndarray
    start: np.ndarray  # place of the run's first word in the block
    size: np.ndarray  # windows in it
    same: np.ndarray  # number among the distinct runs
    first: np.ndarray  # an example of each distinct run


class Block:
    """The words of some documents of the staged copy, with the anchors of their windows."""

    def __init__(self, path: str, group: int, width: int, hashes: WordHashes, frequent: np.ndarray):
        words, keys, twice, starts, at = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], [np.empty(0, bool)], [np.empty(0, np.int64)], 0
        for text in block_rows(path, group)["text"].to_pylist():
            found = hashes.of((text or b"").split())
            words.append(found)
            if len(found) >= width:
                key, ties = anchors(found, width, frequent)
                keys.append(key)
                twice.append(ties)
                starts.append(np.arange(at, at + len(keys[-1])))
            at += len(found)
        self.words, self.keys, self.twice, self.starts = map(np.concatenate, (words, keys, twice, starts))

    def runs(self, width: int, wanted: np.ndarray | None = None) -> Runs:
        keys, starts = self.keys, self.starts
        if wanted is not None:
            use = np.isin(keys, wanted)
            keys, starts = keys[use], starts[use]
        new = np.r_[True, (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1] + 1)][: len(keys)]
        first = np.flatnonzero(new)
        size = np.diff(np.r_[first, len(keys)])
        if len(size) and size.max() > LONGEST_RUN:  # text that repeats itself; any cut will do
            first = np.concatenate([np.arange(a, a + n, LONGEST_RUN) for a, n in zip(first.tolist(), size.tolist(), strict=True)])
            size = np.diff(np.r_[first, len(keys)])
        start, anchor = starts[first], keys[first]
        if wanted is None:
            return Runs(anchor, start, size, first, first)  # here ``first`` is the run's first window in the block
        # A run is known by its length and the hash of its words in their order.
        key = mixed(range_hashes(self.words, start, size + width - 1) + size.astype(np.uint64))
        _, example, same = np.unique(key, return_index=True, return_inverse=True)
        return Runs(anchor, start, size, same, example)


def range_hashes(words: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of words that depends on their order, whatever its length.

    The hash is a polynomial in an odd factor.  Prefix sums give every range at
    once; multiplying by the inverse factor takes off where the range begins.
    """
    places = len(words) + 1
    powers, inverse = (np.cumprod(np.full(places, f, np.uint64), dtype=np.uint64) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))
    sums = np.cumsum(np.r_[np.uint64(0), mixed(words) * powers[:-1]], dtype=np.uint64)
    return mixed((sums[start + size] - sums[start]) * inverse[start])


def covered(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The stretches (first word, word behind the last) that windows with the given starts cover together."""
    starts = np.unique(starts)
    new = np.flatnonzero(np.diff(starts, prepend=-width - 1) > width)
    return starts[new], starts[np.r_[new[1:] - 1, len(starts) - 1][: len(new)]] + width


def spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places start, start + 1, ... of runs with the given sizes, one run after the other."""
    return np.repeat(start - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum()) if len(size) else np.empty(0, np.int64)


def repeated_windows(sizes: np.ndarray, words: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """For runs with the given sizes (in words), texts and numbers of occurrences: which of their windows occur at least twice."""
    _, numbers = np.unique(words, return_inverse=True)
    begins = np.r_[0, np.cumsum(sizes)[:-1]] + np.arange(len(sizes)) + 1  # a separator stands before each run
    text = np.zeros(len(words) + len(sizes) + 1, np.int64)
    weight = np.zeros(len(text), np.int64)
    text[spread(begins, sizes)] = numbers + 1
    weight[spread(begins, sizes)] = np.repeat(counts, sizes)
    windows = sizes - width + 1
    ends = spread(begins + width, windows)
    out = np.repeat(counts >= 2, windows)
    once = np.flatnonzero(~out)
    if len(once):
        index = WordIndex(text, weight, width + 1)
        for i in range(0, len(once), 1 << 19):
            some = once[i : i + (1 << 19)]
            out[some] = index.longest_repeats(text, ends[some], width) == width
    return out


def without_repeated_passages(docs: DataFrame, width: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the words of any passage of ``width`` words that also starts somewhere else in the corpus.

    1. The texts are copied in blocks that every later pass reads in place, so no
       text is ever shuffled.
    2. Each window has an anchor, its least sequence of eight words.  Windows whose
       anchor occurs once cannot be repeated; they are most of any corpus.
    3. The others travel as runs of neighbouring windows to the shard of their
       anchor, equal runs of a block only once.  Each shard builds a compressed
       full-text index of its runs.  Backward search then gives for each window how
       many of its words are a repeated sequence; the stretches that windows of full
       length cover are reported to their block.
    4. The blocks drop every word of those stretches, without hashing texts again.

    Words are separated by ASCII white space and otherwise compared unchanged, by
    64-bit hashes.  Words that stay are joined by single spaces.  Null and empty
    texts have no words; repeated rows repeat each other's passages.

    Returns doc_id, text, n_words (before) and n_removed, one row per input row.
    """
    if not 2 * GRAM <= width <= int(PLACES):
        raise ValueError(f"passages need {2 * GRAM} to {int(PLACES)} words")
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    texts, blocks = in_blocks(texts)
    everywhere = spark.sparkContext.broadcast(_frequent(texts))

    count = max(1, blocks.count())

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for path, part in batch[["path", "part"]].itertuples(index=False):
                block = Block(path, part, width, hashes, everywhere.value)
                runs = block.runs(width)
                block_anchors, same = np.unique(runs.anchor, return_inverse=True)
                # A run may repeat itself only if its anchor stands in it more than once; it then counts as two.
                # More windows than a window has short sequences cannot share one place of the anchor.
                times = 1 + (np.logical_or.reduceat(block.twice, runs.first) | (runs.size > width - GRAM + 1)) if len(same) else same
                n = np.bincount(same, times, len(block_anchors)).astype(np.int64)
                yield pd.DataFrame({"path": path, "part": part, "anchor": block_anchors.view(np.int64), "n": n})

    found = staged(blocks.repartition(count).mapInPandas(find, "path string, part int, anchor long, n long"), "anchors")
    often = staged(found.groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1"), "repeated_anchors")
    shards = int((often.agg(F.sum("n")).first()[0] or 0) * 1.5 * width // SHARD) + 1
    wanted = found.join(often.select("anchor"), "anchor").groupBy("path", "part").agg(F.collect_list("anchor").alias("anchors"))
    work = staged(blocks.join(wanted, ["path", "part"], "left"), "block_anchors")

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for path, part, wanted in batch[["path", "part", "anchors"]].itertuples(index=False):
                block = Block(path, part, width, hashes, everywhere.value)
                runs = block.runs(width, _keys(wanted))
                times, shard = np.bincount(runs.same, minlength=len(runs.first)), _shard(runs, shards)
                for s in np.unique(shard).tolist():
                    some = runs.first[shard == s]
                    size = runs.size[some] + width - 1
                    words = block.words[spread(runs.start[some], size)]
                    here = shard[runs.same] == s
                    which = np.searchsorted(np.flatnonzero(shard == s), runs.same[here])
                    numbers = {"sizes": size, "counts": times[shard == s], "starts": runs.start[here], "which": which}
                    yield pd.DataFrame({"path": [path], "part": [part], "shard": [s], **{k: [v.astype("<i4").tobytes()] for k, v in numbers.items()}, "words": [words.tobytes()]})

    def search(group: pd.DataFrame) -> pd.DataFrame:
        sizes = [np.frombuffer(x, "<i4").astype(np.int64) for x in group["sizes"]]
        size, words = np.concatenate(sizes), np.frombuffer(b"".join(group["words"]), np.uint64)
        times = np.frombuffer(b"".join(group["counts"]), "<i4").astype(np.int64)
        begin = np.r_[0, np.cumsum(size)[:-1]]
        total = np.add.reduceat(words * mixed(np.arange(len(words), dtype=np.uint64) - np.repeat(begin, size).astype(np.uint64) + np.uint64(1)), begin)
        _, example, same = np.unique(mixed(total + size.astype(np.uint64)), return_index=True, return_inverse=True)
        weight = np.bincount(same, times, len(example)).astype(np.int64)
        windows = size - width + 1
        bits = repeated_windows(size[example], words[spread(begin[example], size[example])], weight, width)
        own = np.r_[0, np.cumsum(windows[example])[:-1]]
        bits = bits[spread(own[same], windows)]
        cuts = np.cumsum([int((s - width + 1).sum()) for s in sizes])[:-1]
        found = []
        for size, repeated, starts, which in zip(sizes, np.split(bits, cuts), group["starts"], group["which"], strict=True):
            starts, which = (np.frombuffer(x, "<i4").astype(np.int64) for x in (starts, which))
            windows = size - width + 1
            own = np.r_[0, np.cumsum(windows)[:-1]]
            places = spread(starts, windows[which])[repeated[spread(own[which], windows[which])]]
            found.append([x.astype("<i4").tobytes() for x in covered(places, width)])
        return group[["path", "part"]].assign(first=[f for f, _ in found], end=[e for _, e in found])

    sent = work.repartition(count).mapInPandas(send, "path string, part int, shard int, sizes binary, counts binary, starts binary, which binary, words binary")
    gone = staged(sent.groupBy("shard").applyInPandas(search, "path string, part int, first binary, end binary"), "repeated_stretches")
    gone = gone.groupBy("path", "part").agg(F.collect_list("first").alias("first"), F.collect_list("end").alias("end"))
    work = staged(blocks.join(gone, ["path", "part"], "left"), "block_stretches")

    def drop(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, part, *edges in batch[["path", "part", "first", "end"]].itertuples(index=False):
                rows = block_rows(path, part)
                texts = [(text or b"").split() for text in rows["text"].to_pylist()]
                sizes = np.fromiter(map(len, texts), np.int64, len(texts))
                first, end = (np.frombuffer(b"".join(x) if x is not None else b"", "<i4") for x in edges)
                change = np.bincount(first, minlength=sizes.sum() + 1) - np.bincount(end, minlength=sizes.sum() + 1)
                stays = np.cumsum(change)[:-1] == 0
                at, out, gone = 0, [], []
                for words, n in zip(texts, sizes.tolist(), strict=True):
                    keep = stays[at : at + n]
                    out.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep).tolist()]).decode())
                    gone.append(n - int(keep.sum()))
                    at += n
                for i in range(0, len(out), 2000):
                    ids = rows["doc_id"].slice(i, 2000).to_pandas(integer_object_nulls=True)
                    yield pd.DataFrame({"doc_id": ids, "text": out[i : i + 2000], "n_words": sizes[i : i + 2000], "n_removed": gone[i : i + 2000]})

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return work.repartition(count).mapInPandas(drop, f"doc_id {id_type}, text string, n_words long, n_removed long")


def _keys(wanted: np.ndarray | None) -> np.ndarray:
    return np.empty(0, np.uint64) if wanted is None else np.asarray(wanted, np.int64).view(np.uint64)


def _shard(runs: Runs, shards: int) -> np.ndarray:
    return (mixed(runs.anchor[runs.first]) % np.uint64(shards)).astype(np.int64)


def _frequent(texts: DataFrame) -> np.ndarray:
    """Bits of the short sequences that several sampled documents hold."""
    share = SAMPLE / max(SAMPLE, texts.count())
    sample = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            places = [np.unique(window_hashes(hashes.of((text or b"").split()), GRAM) % np.uint64(TABLE_BITS)) for text in batch["text"]]
            place, n = np.unique(np.concatenate(places), return_counts=True) if places else ([], [])
            yield pd.DataFrame({"place": place, "n": n}).astype("int64")

    places = sample.select("text").mapInPandas(cut, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).filter("n >= 8").select("place")
    bits = np.zeros(TABLE_BITS // 8, np.uint8)
    at = places.toPandas()["place"].to_numpy(np.int64)
    np.bitwise_or.at(bits, at >> 3, (1 << (at & 7)).astype(np.uint8))
    return bits


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words before and removed, and the hash of what stays, for every document; passages have 35 words."""
    kept = without_repeated_passages(table(spark, tables_dir, "documents"), width=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

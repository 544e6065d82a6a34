"""Text that repeats back to back: maximal periodic runs of words, found by uniting suffix classes in order of common length."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.common import WordHashes, window_hashes

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def common_lengths(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a word sequence in sorted order, and how many words each shares with the one before it.

    Suffixes are ranked by their first 1, 2, 4, ... words until all ranks differ.
    The same ranks then give the shared lengths, from the longest step down.
    """
    n = len(words)
    ranks, width = [np.unique(words, return_inverse=True)[1].astype(np.int64)], 1
    while width < n and ranks[-1].max() < n - 1:
        after = np.zeros(n, np.int64)  # 0: the text ends before
        after[:-width] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)[1].astype(np.int64))
        width *= 2
    order = np.argsort(ranks[-1], kind="stable")
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n - 1, np.int64)
    for step in range(len(ranks) - 1, -1, -1):
        width, rank = 1 << step, ranks[step]
        inside = np.maximum(a, b) + width <= n
        same = inside & (rank[np.where(inside, a, 0)] == rank[np.where(inside, b, 0)])
        grown = same * width
        shared, a, b = shared + grown, a + grown, b + grown
    return order, shared


def periodic_runs(words: np.ndarray, min_length: int = 24, min_repeats: int = 3) -> list[tuple[int, int, int]]:
    """Maximal runs (start, length, period) of at least ``min_length`` words and ``min_repeats`` periods, by start, then period.

    ``words`` are numbers that are equal where the words are.  Neighbours in
    suffix order are united from the longest common length down.  Each class keeps
    its positions sorted.  Two positions of a class that become neighbours at
    distance d, while the common length is l, mean that d + l words from the first
    one have period d; no smaller period is possible, as it would have put a third
    position between them.  The pair at the start of a run gives its whole length.
    """
    least = min_length - min_length // min_repeats  # no run is seeded by a shorter common length
    if len(words) < min_length:
        return []
    windows = np.sort(window_hashes(words, least))
    if not (windows[1:] == windows[:-1]).any():
        return []
    order, shared = common_lengths(words)
    at = np.flatnonzero(shared >= least)
    at = at[np.argsort(-shared[at], kind="stable")]
    owner = list(range(len(words)))
    places: dict[int, list[int]] = {}
    runs = []
    for a, b, length in zip(order[at].tolist(), order[at + 1].tolist(), shared[at].tolist(), strict=True):
        large, small = owner[a], owner[b]
        into, moved = places.get(large) or [a], places.pop(small, None) or [b]
        if len(into) < len(moved):
            places.pop(large, None)
            large, small, into, moved = small, large, moved, into
        farthest = length // (min_repeats - 1)
        for p, following in zip(moved, [*moved[1:], len(words)], strict=True):
            i = bisect(into, p)
            # Neighbours that come from the same class were neighbours before.
            if i and p - into[i - 1] <= farthest and owner[into[i - 1]] == large:
                runs.append((into[i - 1], length + p - into[i - 1], p - into[i - 1]))
            if i < len(into) and into[i] - p <= farthest and into[i] < following:
                runs.append((p, length + into[i] - p, into[i] - p))
            into.insert(i, p)
        for p in moved:
            owner[p] = large
        places[large] = into
    found = {(s, n, q) for s, n, q in runs if n >= min_length and (not s or words[s - 1] != words[s - 1 + q])}
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 24, min_repeats: int = 3) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut down to its first period.

    Words are split at ASCII white space and compared exactly.  A run is a stretch
    of at least ``min_length`` words and ``min_repeats`` times its smallest period
    that can't be extended on either side.  Runs may overlap; a word is dropped if
    it stands behind the first period of any run.

    Returns one row per row of ``docs``: the id (of any type, null too), ``n_words``, ``runs`` (start
    in words from 0, length, period; by start, then period) and ``text`` (kept
    words joined by one space).  Null, empty and blank texts have no words, no
    runs and an empty text.  Repeated rows stay repeated; other columns are
    neither read nor returned.  A text is worked on whole in one task.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("_text"))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            counts, runs, kept = [], [], []
            for value in batch.column(1):
                words = (value.as_py() or b"").split()  # of bytes: splits at ASCII white space only
                found = periodic_runs(hashes.of(words), min_length, min_repeats)
                counts.append(len(words))
                runs.append([{"start": s, "length": n, "period": q} for s, n, q in found])
                if found:
                    keep = np.ones(len(words), bool)
                    for s, n, q in found:
                        keep[s + q : s + n] = False
                    words = [words[i] for i in np.flatnonzero(keep).tolist()]
                kept.append(b" ".join(words))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(runs, _ARROW_RUNS), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["_id", "n_words", "runs", "_text"])

    id_type = texts.schema["_id"].dataType.simpleString()
    found = texts.mapInArrow(collapse, f"_id {id_type}, n_words long, runs {RUNS}, _text binary")
    return found.select(F.col("_id").alias(id_col), "n_words", "runs", F.col("_text").cast("string").alias("text"))


def run_summary(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per text: number of runs, the run that repeats most often, and digests of all runs and of the collapsed text.

    The run with the greatest length / period is chosen by cross-multiplication, so
    no rounding decides; ties go to the smallest start, then period.
    """
    def stronger(best, run):
        left, right = run["length"] * best["period"], best["length"] * run["period"]
        return F.when(best.isNull() | (left > right), run).otherwise(best)  # runs come by start, then period

    best = F.aggregate("runs", F.get("runs", F.lit(0)), stronger)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = collapsed.withColumn("_best", best)
    return rows.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"_best.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )

"""Shared helpers: tables, ASCII white space, and fast hashes of words and word windows."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: The white space that separates words: space and the control characters 9 to 13.
SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Factor of the polynomial window hash; odd, so that no bits are lost.
FACTOR = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def without_spaces(text: Column) -> Column:
    """The text with every white-space character deleted."""
    for c in SPACES:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def unused(name: str, df: DataFrame) -> str:
    """``name``, with underscores in front for as long as ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_computed(df: DataFrame, added: str, start: Callable[[], Callable[[pa.RecordBatch], dict]], drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` without the columns ``drop`` and with the columns ``added`` (a schema such as ``"size long"``), computed in Python.

    ``start`` is called once in each task.  What it returns is called for every
    Arrow batch and gives the values of each added column.  All other columns stay
    in Arrow, so that long ids keep every digit even next to a null.  Added columns
    replace those of the same name.
    """
    new = StructType.fromDDL(added)
    gone = {name.lower() for name in (*drop, *new.names)}
    kept = [f for f in df.schema if f.name.lower() not in gone]
    names = [f.name for f in kept]
    kinds = {f.name: to_arrow_type(f.dataType) for f in new}

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values_of = start()
        for batch in batches:
            values = values_of(batch)
            columns = [*map(batch.column, names), *(pa.array(values[name], kind) for name, kind in kinds.items())]
            yield pa.RecordBatch.from_arrays(columns, [*names, *kinds])

    return df.mapInArrow(compute, StructType([*kept, *new]))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file; the folder defaults to the TOKENIZER_DIR setting."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordHashes(dict):
    """64-bit hashes of words (bytes), remembered while a task runs; the memory is emptied when it grows large."""

    def __init__(self, most: int = 1_000_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits, so that any bits can choose a bucket."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive words, in order; none if there are fewer words."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    # Hashes of runs of 1, 2, 4, ... words are combined by the binary digits of the width.
    out, start, run, size, factor = None, 0, words, 1, FACTOR
    while True:
        if width & size:
            part = run[start : start + count]
            out = part.copy() if out is None else out * np.uint64(factor) + part
            start += size
        if 2 * size > width:
            return mixed(out)
        run = run[:-size] * np.uint64(factor) + run[size:]
        factor = factor * factor & MASK
        size *= 2

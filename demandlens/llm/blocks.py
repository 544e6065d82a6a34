"""A copy of a corpus in blocks that tasks read in place, for work that passes over the texts several times."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

from demandlens.sources.workspace import run_dir, staged

#: Bytes of text in a block.
BLOCK = 12 << 20


def _open(path: str):
    store, place = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    return store.open_input_file(place)


def in_blocks(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Copy ``texts``; returns the copy and its blocks (path, part).

    Every pass finds the same rows in a block, in the same order.  Results for a
    block can so be brought to its texts, and texts need not be shuffled to them.
    """
    spark, path = texts.sparkSession, run_dir(texts.sparkSession, "text_blocks")
    texts.write.option("parquet.block.size", BLOCK).option("compression", "zstd").parquet(path)

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                with _open(path) as file:
                    yield pd.DataFrame({"path": path, "part": range(pq.ParquetFile(file).num_row_groups)})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select("path")
    return spark.read.schema(texts.schema).parquet(path), staged(files.mapInPandas(parts, "path string, part int"), "blocks")


def block_rows(path: str, part: int) -> pa.Table:
    with _open(path) as file:
        return pq.ParquetFile(file).read_row_group(part)

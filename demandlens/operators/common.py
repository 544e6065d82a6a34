"""Small relational helpers: per-group ranking and top-k, null-safe semi-joins."""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.sources.workspace import staged

PID = "portfolio_id"


def ranked(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Adds a 1-based ``row_number`` over ``order`` within each ``partition`` group."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    ``row_number() <= k`` lets Spark plan a per-partition group limit before
    the shuffle, so a group never ships more than ``k`` rows per partition.
    """
    return ranked(df, partition, order, name).filter(F.col(name) <= k)


def ranked_overall(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Numbers all rows from 1 in ``order`` without bringing them into one task.

    Rows are range-partitioned and sorted, which gives each its place in its
    partition; the rows in earlier partitions are added.  Only one count per
    partition is summed up in a single task.
    """
    sort = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = staged(sort.withColumn("_place", F.monotonically_increasing_id()), "ranked")
    part, row = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    found = placed.withColumn("_part", part).join(F.broadcast(starts), "_part")  # one row per partition
    return found.withColumn(name, F.col("_start") + row + 1).drop("_place", "_part", "_start")


def null_safe_keys(left: DataFrame, right: DataFrame, keys: Iterable[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def semi_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` occur in ``keys_df``; NULL keys match NULL."""
    l, r = df.alias("_l"), keys_df.select(*keys).alias("_r")
    return l.join(r, null_safe_keys(l, r, keys), "left_semi")

"""The item rollup kept as stored tables by month, brought up to date for changed months only.

A store folder holds three tables:

* ``sums``: item sums of every portfolio with both candidate brand levels;
* ``rollup``: the rollup itself, with the brand level each portfolio had;
* ``ledger``: the state of each month.  A month is marked open before its demand
  is replaced and done once its rollup is written, so a run that was stopped is
  finished by the next one.

All writes replace whole months, so repeating one gives the same tables.
"""

from __future__ import annotations

import datetime as _dt
from typing import List, Sequence, Tuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.operators.common import PID
from demandlens.operators.rollup import ROLLUP_KEYS, rollup_sums, scoped_item_sums
from demandlens.operators.scope import choose_brand_level
from demandlens.sources.schemas import QUANTITY_MEASURES
from demandlens.sources.stores import path_exists, read_demand_store
from demandlens.sources.workspace import staged

_MEASURES = ", ".join(f"{m} double" for m in QUANTITY_MEASURES)
SUMS = (
    f"{PID} string, franchise string, report_key string, level7 string, level5 string, level6 string, {_MEASURES}, "
    "_override boolean, _empty boolean, month date"
)
ROLLUP = f"{PID} string, franchise string, report_key string, level7 string, brand string, {_MEASURES}, brand_level string, _empty boolean, month date"
LEDGER = "state string, month date"


def _replace_months(rows: DataFrame, months: Sequence[_dt.date], path: str, schema: str) -> None:
    """Replaces ``months``; one without rows gets a single marked row, as an empty partition would keep its old rows."""
    spark = rows.sparkSession
    marks = spark.createDataFrame([(m, True) for m in months], "month date, _empty boolean")
    both = rows.withColumn("_empty", F.lit(False)).unionByName(marks, allowMissingColumns=True)
    names = spark.createDataFrame([], schema).columns
    (
        both.select(*names).hint("rebalance", "month")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    )


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path).filter("not _empty").drop("_empty")


def read_item_sums(spark: SparkSession, store: str) -> DataFrame:
    return _read(spark, f"{store}/sums", SUMS)


def read_item_rollup(spark: SparkSession, store: str) -> DataFrame:
    """The stored rollup, with the columns of :func:`rollup_sums`."""
    return _read(spark, f"{store}/rollup", ROLLUP).select(*ROLLUP_KEYS, *QUANTITY_MEASURES)


def mark_months(spark: SparkSession, store: str, months: Sequence[_dt.date], state: str) -> None:
    if months:
        rows = spark.createDataFrame([(state, m) for m in months], LEDGER).coalesce(1)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{store}/ledger")


def open_months(spark: SparkSession, store: str) -> List[_dt.date]:
    """Months whose demand changed and whose rollup isn't written yet; at most one value per calendar month."""
    if not path_exists(spark, f"{store}/ledger"):
        return []
    return sorted(r[0] for r in spark.read.schema(LEDGER).parquet(f"{store}/ledger").filter("state = 'open'").select("month").collect())


def update_rollup(
    spark: SparkSession, demand_store: str, store: str, portfolios: DataFrame, override_pairs: Sequence[Tuple[str, str]] = ()
) -> List[_dt.date]:
    """Brings the rollup up to date for all open months and returns the months it rewrote.

    Only the open months' partitions of the demand store are read.  Where new rows
    change a portfolio's brand level, its other months are rewritten as well, from
    the stored sums.
    """
    months = open_months(spark, store)
    if not months:
        return []
    demand = read_demand_store(spark, demand_store).filter(F.col("month").isin(months))
    _replace_months(scoped_item_sums(demand, portfolios, override_pairs), months, f"{store}/sums", SUMS)
    sums = read_item_sums(spark, store)
    levels = staged(choose_brand_level(sums).select(PID, "brand_level"), "brand-levels")
    rewrite = set(months)
    if path_exists(spark, f"{store}/rollup"):
        written = _read(spark, f"{store}/rollup", ROLLUP).select(PID, "month", F.col("brand_level").alias("_was")).distinct()
        moved = written.join(levels, PID).filter("brand_level <> _was")
        rewrite |= {r[0] for r in moved.select("month").distinct().collect()}
    rows = rollup_sums(sums.filter(F.col("month").isin(sorted(rewrite))), levels=levels).join(levels, PID)
    # Written elsewhere first: nothing may read a table while its months are replaced.
    _replace_months(staged(rows, "rollup-months"), sorted(rewrite), f"{store}/rollup", ROLLUP)
    mark_months(spark, store, months, "done")
    return sorted(rewrite)

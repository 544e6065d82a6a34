"""Partitioned Parquet stores that loads rewrite slice by slice.

* The demand store is partitioned by ``(dataset, month)``; a load replaces
  exactly the partitions its rows fall in (dynamic partition overwrite).
* The history store is partitioned by ``(month, portfolio_id)``; a run
  replaces its own ``(portfolio, M-1)`` slices.
* The usage log is append-only; an ingest adds only events it does not hold.

Overwriting a partition with Spark replaces it as a whole, so running a load
again, or again after it stopped part way, leaves the same store.  A slice
that must become empty is written as a single placeholder row (flag
``_placeholder``), because a partition overwrite with no rows would leave the
old rows in place; readers drop placeholder rows.  Writes are rebalanced by
the partition columns so each partition is written by few tasks and AQE
splits a hot partition instead of sending it to one task.
"""

from __future__ import annotations

import datetime as _dt
from typing import Iterable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.functions.expr import add_months, report_month
from demandlens.sources import schemas as S
from demandlens.sources.tables import conform, quarantined
from demandlens.sources.workspace import staged

PLACEHOLDER = "_placeholder"


def _store_schema(schema: T.StructType, partition_by: Iterable[str]) -> T.StructType:
    parts = list(partition_by)
    fields = [f for f in schema.fields if f.name not in parts]
    fields.append(T.StructField(PLACEHOLDER, T.BooleanType(), True))
    fields += [schema[p] for p in parts]
    return T.StructType(fields)


def _write_partitions(df: DataFrame, path: str, partition_by) -> None:
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _placeholders(spark: SparkSession, keys: DataFrame, schema: T.StructType) -> DataFrame:
    """One placeholder row per key row; every other column NULL."""
    cols = []
    for f in schema.fields:
        if f.name in keys.columns:
            cols.append(F.col(f.name).cast(f.dataType))
        elif f.name == PLACEHOLDER:
            cols.append(F.lit(True).alias(PLACEHOLDER))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return keys.select(*cols)


def _read_store(spark: SparkSession, path: str, schema: T.StructType, columns) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df.filter(F.col(PLACEHOLDER).isNull() | ~F.col(PLACEHOLDER)).select(*columns)


# Demand store -------------------------------------------------------------

DEMAND_PARTITIONS = ("dataset", "month")
DEMAND_STORE = _store_schema(S.DEMAND, DEMAND_PARTITIONS)


def write_demand_rows(rows: DataFrame, store: str) -> None:
    """Replaces the ``(dataset, month)`` partitions that ``rows`` (conformed demand) fall in."""
    out = rows.select(*[F.col(c) for c in S.DEMAND_COLUMNS]).withColumn(PLACEHOLDER, F.lit(False))
    _write_partitions(out.select(*DEMAND_STORE.fieldNames()), store, DEMAND_PARTITIONS)


def load_demand(raw: DataFrame, store: str, quarantine: str) -> None:
    """Loads a raw demand table: conformed rows into the store, unplaceable rows to ``quarantine``.

    The quarantine folder holds the set-aside rows of the latest load.
    """
    quarantined(raw).write.mode("overwrite").parquet(quarantine)
    write_demand_rows(conform(raw), store)


def read_demand_store(spark: SparkSession, store: str) -> DataFrame:
    return _read_store(spark, store, DEMAND_STORE, S.DEMAND_COLUMNS)


def refresh_demand(
    spark: SparkSession, store: str, extract: DataFrame, dataset: str, as_of
) -> None:
    """Refreshes dataset ``dataset``: stored months through ``M-2`` stay, later months come from ``extract``.

    Only partitions of ``dataset`` after ``M-2`` are written; stored months that
    the extract no longer has are emptied.  When the store holds nothing of
    ``dataset`` yet, every extract month is written.  Markers around such a first
    load make a later run repeat it in full if it was stopped part way.
    """
    keep_through = add_months(report_month(as_of), -2)
    rows = extract.filter(F.col("dataset") == dataset)
    begun, finished = (f"{store}/_first_load/{state}/{quote(dataset, safe='')}" for state in ("begun", "finished"))
    stored = read_demand_store(spark, store).filter(F.col("dataset") == dataset) if path_exists(spark, store) else None
    broken_off = path_exists(spark, begun) and not path_exists(spark, finished)
    if stored is None or broken_off or stored.isEmpty():
        mark = spark.range(1)
        mark.write.mode("overwrite").parquet(begun)
        write_demand_rows(rows, store)
        mark.write.mode("overwrite").parquet(finished)
        return
    rows = rows.filter(F.col("month") > F.lit(keep_through))
    months = stored.filter(F.col("month") > F.lit(keep_through)).select("dataset", "month").distinct()
    empty = months.join(rows.select("dataset", "month").distinct(), ["dataset", "month"], "left_anti")
    # Written first: the store is read for its months while its partitions are about to be replaced.
    ph = staged(_placeholders(spark, empty, DEMAND_STORE), "emptied-months")
    data = rows.select(*S.DEMAND_COLUMNS).withColumn(PLACEHOLDER, F.lit(False)).select(*DEMAND_STORE.fieldNames())
    _write_partitions(data.unionByName(ph), store, DEMAND_PARTITIONS)


def changed_partitions(spark: SparkSession, store: str, extract: DataFrame, datasets: DataFrame, after: _dt.date) -> DataFrame:
    """Which (dataset, month) partitions after ``after`` an ``extract`` changes.

    Compares row counts and digests per partition, with sums rounded so that the
    order of additions doesn't matter.  Returns the changed partitions; pass them to
    :func:`write_changed` with the same ``extract``.  Only ``datasets`` (column
    ``dataset``) are touched, and only their later months are read.
    """
    measures = [f.name for f in S.DEMAND.fields if f.dataType == T.DoubleType()]
    values = [F.round(F.col(c), 3) if c in measures else F.col(c) for c in S.DEMAND_COLUMNS]

    def digests(rows: DataFrame, side: str) -> DataFrame:
        found = rows.withColumn("_h", F.xxhash64(*values).cast("decimal(38,0)"))
        return found.groupBy(*DEMAND_PARTITIONS).agg(F.struct(F.count("*").alias("n"), F.sum("_h").alias("h")).alias(side))

    later = read_demand_store(spark, store).filter(F.col("month") > F.lit(after)).join(datasets, "dataset", "left_semi")
    both = digests(later, "stored").join(digests(extract, "fresh"), list(DEMAND_PARTITIONS), "full")
    return both.filter("not stored <=> fresh").select(*DEMAND_PARTITIONS, F.col("fresh").isNull().alias("emptied"))


def write_changed(spark: SparkSession, store: str, extract: DataFrame, changed: DataFrame) -> None:
    """Replaces the partitions in ``changed`` by their rows of ``extract``; emptied ones get a placeholder."""
    data = extract.join(changed, list(DEMAND_PARTITIONS), "left_semi").select(*S.DEMAND_COLUMNS).withColumn(PLACEHOLDER, F.lit(False))
    emptied = _placeholders(spark, changed.filter("emptied").select(*DEMAND_PARTITIONS), DEMAND_STORE)
    _write_partitions(data.select(*DEMAND_STORE.fieldNames()).unionByName(emptied), store, DEMAND_PARTITIONS)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


# History store ------------------------------------------------------------

HISTORY_PARTITIONS = ("month", "portfolio_id")
HISTORY_STORE = _store_schema(S.HISTORY, HISTORY_PARTITIONS)
PROGRESS = T.StructType([T.StructField("month", T.DateType())])


def import_history(history: DataFrame, store: str) -> None:
    """Brings a flat history table (either layout) into the partitioned store."""
    out = history.select(*S.HISTORY_COLUMNS).withColumn(PLACEHOLDER, F.lit(False))
    _write_partitions(out.select(*HISTORY_STORE.fieldNames()), store, HISTORY_PARTITIONS)


def read_history_store(spark: SparkSession, store: str) -> DataFrame:
    return _read_store(spark, store, HISTORY_STORE, S.HISTORY_COLUMNS)


def history_rows(panel: DataFrame, as_of, written_at: _dt.datetime) -> DataFrame:
    """The ``M-1`` slice of a scored panel in history layout, stamped with the run time."""
    month = add_months(report_month(as_of), -1)
    return panel.filter(F.col("month") == F.lit(month)).select(
        *[F.lit(written_at).cast(T.TimestampNTZType()).alias(c) if c == "written_at" else F.col(c)
          for c in S.HISTORY_COLUMNS]
    )


def upsert_history(spark: SparkSession, store: str, new_rows: DataFrame, portfolios: DataFrame, as_of) -> None:
    """Replaces the ``(portfolio, M-1)`` slice of every portfolio in the run with ``new_rows``.

    A run portfolio without new rows gets an empty slice; other slices are not touched.
    """
    month = add_months(report_month(as_of), -1)
    data = new_rows.select(*S.HISTORY_COLUMNS).withColumn(PLACEHOLDER, F.lit(False))
    run = portfolios.select("portfolio_id").distinct().withColumn("month", F.lit(month))
    empty = run.join(new_rows.select("portfolio_id").distinct(), "portfolio_id", "left_anti")
    ph = _placeholders(spark, empty, HISTORY_STORE)
    _write_partitions(data.select(*HISTORY_STORE.fieldNames()).unionByName(ph), store, HISTORY_PARTITIONS)


def record_progress(spark: SparkSession, progress: str, month: _dt.date) -> None:
    """Marks ``month`` done; the marker is written after the month's slices."""
    spark.createDataFrame([(month,)], PROGRESS).write.mode("overwrite").parquet(f"{progress}/{month.isoformat()}")


def done_months(spark: SparkSession, progress: str) -> set:
    if not path_exists(spark, progress):
        return set()
    return {r[0] for r in spark.read.schema(PROGRESS).parquet(f"{progress}/*").collect()}


# Usage log ----------------------------------------------------------------


def append_usage_log(spark: SparkSession, events: DataFrame, log: str) -> None:
    """Appends kept events whose ``event_id`` the log does not hold yet (one row per event)."""
    new = events.dropDuplicates(["event_id"])
    if path_exists(spark, log):
        held = spark.read.schema(S.USAGE_LOG).parquet(log).select("event_id")
        new = new.join(held, "event_id", "left_anti")
    new.select(*S.USAGE_LOG.fieldNames()).write.mode("append").parquet(log)


def read_usage_log(spark: SparkSession, log: str) -> DataFrame:
    return spark.read.schema(S.USAGE_LOG).parquet(log)

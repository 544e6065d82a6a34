"""Usage events as a stream: the usage log and daily section counts, kept current as events arrive.

Both queries read a folder that event files land in and keep no streaming state.
A retried delivery repeats its whole row, so it falls on the day of the first one:
each batch drops the events that the days it touches already hold.  What a batch
costs depends on those days, not on how long the stream has run, and an event
counts once however late it or its repeat arrives.

Events are stored by day and batch.  A batch that runs again after a restart
replaces what it wrote before.
"""

from __future__ import annotations

import datetime as _dt
from typing import Callable, List, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from demandlens.operators.usage import LOG_COLUMNS, usage_daily_counts, usage_events_kept
from demandlens.sources import schemas as S
from demandlens.sources.stores import path_exists

STORED_EVENTS = T.StructType(
    list(S.USAGE_LOG.fields) + [T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType())]
)


def _replace_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    rows = df.hint("rebalance", partition_by[0])
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def add_events(batch: DataFrame, batch_id: int, log: str) -> List[_dt.date]:
    """Stores a batch's kept events that ``log`` does not hold yet; returns the days they fall on."""
    spark = batch.sparkSession
    rows = usage_events_kept(batch).dropDuplicates(["event_id"]).withColumn("day", F.to_date("created_at"))
    # One value per calendar day in the batch; they select the partitions to compare with.
    days = [r[0] for r in rows.select("day").distinct().collect()]
    if days and path_exists(spark, log):
        held = spark.read.schema(STORED_EVENTS).parquet(log)
        held = held.filter(F.col("day").isin(days) & (F.col("batch_id") != batch_id)).select("day", "event_id")
        rows = rows.join(held, ["day", "event_id"], "left_anti")
    if days:
        rows = rows.select(*LOG_COLUMNS, "day").withColumn("batch_id", F.lit(batch_id).cast("long"))
        _replace_partitions(rows, log, "day", "batch_id")
    return days


def _start(
    spark: SparkSession, source: str, handle: Callable[[DataFrame, int], None], checkpoint: str,
    max_files_per_trigger: Optional[int], available_now: bool,
) -> StreamingQuery:
    reader = spark.readStream.schema(S.USAGE_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_usage_log(
    spark: SparkSession, source: str, log: str, checkpoint: str, max_files_per_trigger: Optional[int] = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps the usage log at ``log`` current: each kept event once."""

    def append(batch: DataFrame, batch_id: int) -> None:
        add_events(batch, batch_id, log)

    return _start(spark, source, append, checkpoint, max_files_per_trigger, available_now)


def read_streamed_log(spark: SparkSession, log: str) -> DataFrame:
    return spark.read.schema(STORED_EVENTS).parquet(log).select(*LOG_COLUMNS)


def start_usage_daily(
    spark: SparkSession, source: str, events_store: str, daily_store: str, checkpoint: str,
    max_files_per_trigger: Optional[int] = None, available_now: bool = True,
) -> StreamingQuery:
    """Keeps daily copies, clicks and distinct items per section up to date.

    Each batch adds its events to ``events_store`` and counts only the days it
    touched again, from all their events.
    """

    def recount(batch: DataFrame, batch_id: int) -> None:
        days = add_events(batch, batch_id, events_store)
        if days:
            events = batch.sparkSession.read.schema(STORED_EVENTS).parquet(events_store).filter(F.col("day").isin(days))
            _replace_partitions(usage_daily_counts(events.select(*LOG_COLUMNS)), daily_store, "day")

    return _start(spark, source, recount, checkpoint, max_files_per_trigger, available_now)


def read_usage_daily(spark: SparkSession, daily_store: str) -> DataFrame:
    schema = "section string, copies long, clicks long, items long, day date"
    return spark.read.schema(schema).parquet(daily_store).select("day", "section", "copies", "clicks", "items")

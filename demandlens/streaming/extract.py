"""The demand store kept current while warehouse facts arrive as a stream.

Each micro-batch lands its facts partitioned by month and batch.  The months
it touched are then extracted again from all their landed facts, and replace
those months of the demand store.  Replaying a batch after a restart rewrites
the same partitions, so no fact is lost or counted twice.  Nothing is kept in
streaming state: what a batch costs depends on the months it touches.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from demandlens.functions.expr import month_start
from demandlens.operators.extract import demand_extract, in_months
from demandlens.sources import schemas as S
from demandlens.sources.stores import write_demand_rows

LANDED = StructType(S.SALES_FACT.fields + [StructField("month", DateType()), StructField("batch", LongType())])


def start_extract_stream(
    spark: SparkSession,
    fact_source: str,
    product: DataFrame,
    location: DataFrame,
    matrix: DataFrame,
    dataset: str,
    store: str,
    landed: str,
    checkpoint: str,
    first_month="2021-01-01",
    last_month="2025-12-01",
    location_column: Optional[str] = None,
    location_values: Sequence[str] = (),
    franchises: Sequence[str] = (),
    max_files_per_trigger: Optional[int] = None,
) -> StreamingQuery:
    """Reads new fact files under ``fact_source`` and updates ``dataset`` in the demand store."""
    reader = spark.readStream.schema(S.SALES_FACT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    facts = in_months(reader.parquet(fact_source), first_month, last_month).withColumn("month", month_start("sales_date"))

    def update_months(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch", F.lit(batch_id))
            .hint("rebalance", "month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "batch")
            .parquet(landed)
        )
        session = batch.sparkSession
        all_landed = session.read.schema(LANDED).parquet(landed)
        # One value per calendar month of the range at most.
        months = [r[0] for r in all_landed.filter(F.col("batch") == batch_id).select("month").distinct().collect()]
        if months:
            touched = all_landed.filter(F.col("month").isin(months)).drop("month", "batch")
            rows = demand_extract(touched, product, location, matrix, dataset, first_month, last_month,
                                  location_column, location_values, franchises)
            write_demand_rows(rows, store)

    return (
        facts.writeStream.foreachBatch(update_months)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

"""How many different items were ordered over a span of months, answered from one small sketch per dataset and month."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCHES = "items binary, dataset string, month date"
#: 2^13 registers: a standard error of 0.9 percent, and exact counts for small sets.
PRECISION = 13


def write_item_sketches(demand: DataFrame, store: str) -> None:
    """One distinct-count sketch of the ordered items per (dataset, month) of conformed demand; replaces only those."""
    ordered = demand.filter("actual > 0 and catalog_number is not null")
    sketches = ordered.groupBy("dataset", "month").agg(F.hll_sketch_agg("catalog_number", PRECISION).alias("items"))
    writer = sketches.select("items", "dataset", "month").coalesce(1).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("dataset", "month").parquet(store)


def item_reach(spark: SparkSession, store: str, spans: Sequence[int] = (3, 12, 24)) -> DataFrame:
    """Estimated distinct items over the ``span`` months that end with each stored month, from the sketches alone."""
    sketches = spark.read.schema(SKETCHES).parquet(store)
    span = F.explode(F.array(*[F.lit(s) for s in spans])).alias("span")
    reached = sketches.select("dataset", "items", "month", span).withColumn(
        "month", F.explode(F.expr("sequence(month, add_months(month, span - 1), interval 1 month)")))
    ends = sketches.select("dataset", "month")
    found = reached.join(ends, ["dataset", "month"], "left_semi").groupBy("dataset", "month", "span")
    return found.agg(F.hll_sketch_estimate(F.hll_union_agg("items")).alias("items"))


# Reference SQL (DuckDB) for the tests: the exact counts.
ITEM_REACH_SQL = (
    "WITH ordered AS (SELECT DISTINCT dataset, CAST(date_trunc('month', sales_date) AS DATE) AS month, catalog_number "
    "FROM demand WHERE dataset IS NOT NULL AND sales_date IS NOT NULL AND actual > 0 AND catalog_number IS NOT NULL) "
    "SELECT e.dataset, e.month, s.span, count(DISTINCT o.catalog_number) AS items "
    "FROM (SELECT DISTINCT dataset, month FROM ordered) e CROSS JOIN (SELECT unnest([3, 12, 24]) AS span) s "
    "JOIN ordered o ON o.dataset = e.dataset AND o.month <= e.month AND o.month > e.month - to_months(CAST(s.span AS INTEGER)) "
    "GROUP BY ALL"
)

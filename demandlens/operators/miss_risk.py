"""The chance that the final forecast misses an item's month, learned from the months before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.expr import add_months, month_between, report_month
from demandlens.operators.rollup import DEFAULT_AS_OF

#: Months of experience that a wider group's share of misses counts for in a narrower one.
PRIOR_MONTHS = 4.0


def item_months(demand: DataFrame) -> DataFrame:
    """Conformed demand summed per dataset, item and month; ``missed``: off by more than half of the orders."""
    sums = demand.groupBy("dataset", "catalog_number", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("actual", "df_l2", "stat_l2")])
    return sums.withColumn("missed", F.abs(F.col("actual") - F.col("df_l2")) > F.abs("actual") / 2)


def _signs() -> Column:
    """What is known before the month: the forecast's size (by doublings) and how far planners moved it."""
    size = F.floor(F.log2(1 + F.abs("df_l2")))
    moved = F.abs(F.col("df_l2") - F.col("stat_l2")) / (1 + F.abs("df_l2"))
    return F.struct(size.alias("size"), F.least(F.floor(moved * 5), F.lit(5)).alias("moved"))


def miss_risk(demand: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Risk of a miss for each item-month from M-3 to M0, learned from all months up to M-4.

    The share of misses is taken over all item-months, over those whose forecast
    looks alike, and over the item's own.  Each share leans on the wider one as if
    that were a few more months of experience, so new items start from what
    forecasts like theirs did.  These are plain sums, whatever the number of items.
    """
    months = item_months(demand).withColumn("_signs", _signs())
    past = months.filter(F.col("month") < F.lit(add_months(report_month(as_of), -3)))
    counts = [F.sum(F.col("missed").cast("double")).alias("_m"), F.count("*").alias("_n")]
    missed, rows = past.agg(*counts).first()
    overall = ((missed or 0.0) + 1) / (rows + 2)
    alike = past.groupBy("_signs").agg(*counts).withColumnsRenamed({"_m": "_ma", "_n": "_na"})
    # How the item did against what its forecasts' looks led one to expect.
    expected = past.join(alike, "_signs").groupBy("dataset", F.col("catalog_number").alias("_item")).agg(
        F.sum(F.col("missed").cast("double") - F.col("_ma") / F.col("_na")).alias("_excess"), F.count("*").alias("_n"))
    asked = months.filter(month_between("month", as_of, -3, 0)).join(alike, "_signs", "left")
    asked = asked.join(expected.withColumnRenamed("dataset", "_set"), F.expr("dataset = _set and catalog_number <=> _item"), "left")
    looks = (F.coalesce("_ma", F.lit(0.0)) + PRIOR_MONTHS * overall) / (F.coalesce("_na", F.lit(0)) + PRIOR_MONTHS)
    own = F.coalesce(F.col("_excess") / (F.col("_n") + PRIOR_MONTHS), F.lit(0.0))
    risk = F.greatest(F.lit(0.0), F.least(F.lit(1.0), looks + own))
    closed = F.when(month_between("month", as_of, -3, -1), F.col("missed"))
    return asked.select("dataset", "catalog_number", "month", closed.alias("missed"), risk.alias("risk"))

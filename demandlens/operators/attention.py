"""The attention lists as one table of items, compared across months and with what readers did."""

from __future__ import annotations

from functools import reduce
from typing import Dict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.expr import add_months, midnight, null_if_blank, report_month
from demandlens.operators.common import PID

# Report sections that list items, and the insight table behind each.
ITEM_SECTIONS = {
    "FVA": "negative_fva_items",
    "negBias": "negative_bias_items",
    "posBias": "positive_bias_items",
    "errInc": "error_increase_items",
    "errCont": "error_contributors",
    "fidelity": "fidelity_items",
}
LISTED = (PID, "section", "report_key")


def listed_items(tables: Dict[str, DataFrame]) -> DataFrame:
    """One row per portfolio, section and listed item, with the item's smallest rank."""
    parts = [tables[t].select(PID, F.lit(s).alias("section"), "report_key", "rank") for s, t in ITEM_SECTIONS.items()]
    return reduce(DataFrame.unionByName, parts).groupBy(*LISTED).agg(F.min("rank").cast("int").alias("rank"))


def compare_lists(before: DataFrame, now: DataFrame) -> DataFrame:
    """Items listed in either of two months with both ranks; a NULL item matches a NULL item."""
    none = F.lit(None).cast("int")
    both = before.select(*LISTED, F.col("rank").alias("rank_before"), none.alias("rank_now")).unionByName(
        now.select(*LISTED, none.alias("rank_before"), F.col("rank").alias("rank_now"))
    )
    ranks = both.groupBy(*LISTED).agg(F.max("rank_before").alias("rank_before"), F.max("rank_now").alias("rank_now"))
    return ranks.withColumn("stays", F.col("rank_before").isNotNull() & F.col("rank_now").isNotNull())


def attention_uptake(listed: DataFrame, log: DataFrame, as_of) -> DataFrame:
    """Per portfolio and section: listed items, and those that readers acted on during the report month.

    Report titles are ignored, as they need not identify a portfolio.
    """
    m0 = report_month(as_of)
    acted = (
        log.filter((F.col("created_at") >= midnight(m0)) & (F.col("created_at") < midnight(add_months(m0, 1))))
        .select("section", F.col("catalog_number").alias("report_key"))
        .distinct()
        .withColumn("_acted", F.lit(1))
    )
    counts = listed.join(acted, ["section", "report_key"], "left").groupBy(PID, "section").agg(
        F.count(F.lit(1)).alias("listed"), F.count("_acted").alias("acted")
    )
    return counts.withColumn("uptake", F.col("acted") / F.col("listed"))


def planner_worklist(listed: DataFrame, portfolios: DataFrame, log: DataFrame, as_of) -> DataFrame:
    """One row per planner and item that any of their portfolios lists, with the last time a reader acted on it.

    Portfolios without a planner form one group.  Items of different report levels
    stay apart, as an item number may equal the name of a product line.  Only
    actions within the report month count, whatever section they came from.
    """
    m0 = report_month(as_of)
    level = F.coalesce(null_if_blank("report_level"), F.lit("catalog_number"))
    owners = portfolios.select(PID, null_if_blank("planner").alias("planner"), level.alias("report_level"))
    items = listed.join(owners, PID).groupBy("planner", "report_level", "report_key").agg(
        F.array_sort(F.collect_set(PID)).alias("portfolios"),
        F.array_sort(F.collect_set("section")).alias("sections"),
        F.count_distinct(PID, "section").alias("listings"),
    )
    month = (F.col("created_at") >= midnight(m0)) & (F.col("created_at") < midnight(add_months(m0, 1)))
    acted = log.filter(month).groupBy(F.col("catalog_number").alias("report_key")).agg(F.max("created_at").alias("acted_at"))
    return items.join(acted, "report_key", "left").select(
        "planner", "report_level", "report_key", "portfolios", "sections", "listings", "acted_at")

"""Report-usage analytics: which sections and items readers act on.

Raw events arrive with retried deliveries (same ``event_id``, same row),
loose type spellings and late arrivals.  The usage log keeps item copies and
clicks on the far right of a row (``x > 90``), one row per delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.expr import stripped
from demandlens.operators.common import ranked_overall

LOG_COLUMNS = ("event_id", "type", "catalog_number", "title", "section", "created_at")


def usage_events_kept(events: DataFrame, min_x: int = 90) -> DataFrame:
    """Normalised ``type`` and the copy / far-right click filter, without de-duplication."""
    typed = events.withColumn("type", F.lower(stripped("event_type")))
    keep = (F.col("type") == "copy") | ((F.col("type") == "click") & (F.col("x") > min_x))
    return typed.filter(F.coalesce(keep, F.lit(False))).select(*LOG_COLUMNS)


def usage_log_ingest(events: DataFrame, min_x: int = 90) -> DataFrame:
    """The usage log: kept events, one row per ``event_id`` (retries are whole-row copies)."""
    return usage_events_kept(events, min_x).dropDuplicates(["event_id"])


def usage_section_counts(log: DataFrame) -> DataFrame:
    """Copies, clicks and distinct items per report title and section."""
    return log.groupBy("title", "section").agg(
        F.sum((F.col("type") == "copy").cast("long")).alias("copies"),
        F.sum((F.col("type") == "click").cast("long")).alias("clicks"),
        F.count_distinct("catalog_number").alias("items"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def usage_item_engagement(log: DataFrame) -> DataFrame:
    """Items ranked by how often readers act on them across all reports."""
    g = log.filter(F.col("catalog_number").isNotNull()).groupBy("catalog_number").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("title").alias("reports"),
        F.count_distinct("section").alias("sections"),
        F.max("created_at").alias("last_at"),
    )
    return ranked_overall(g, [F.col("events").desc(), F.col("catalog_number").asc()]).withColumn("rank", F.col("rank").cast("int"))


def usage_daily_counts(log: DataFrame) -> DataFrame:
    """Copies, clicks and distinct items per calendar day of ``created_at`` and section."""
    return log.groupBy(F.to_date("created_at").alias("day"), "section").agg(
        F.sum((F.col("type") == "copy").cast("long")).alias("copies"),
        F.sum((F.col("type") == "click").cast("long")).alias("clicks"),
        F.count_distinct("catalog_number").alias("items"),
    )


# Reference SQL (DuckDB) for the tests.
_LOG_CTE = (
    "log AS (SELECT DISTINCT ON (event_id) event_id, lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g')) AS type, catalog_number, title, section, "
    "created_at FROM usage_events WHERE lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g')) = 'copy' OR (lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g')) = 'click' "
    "AND x > 90))"
)
USAGE_LOG_INGEST_SQL = f"WITH {_LOG_CTE} SELECT * FROM log"
USAGE_SECTION_COUNTS_SQL = (
    f"WITH {_LOG_CTE} SELECT title, section, count(*) FILTER (WHERE type = 'copy') AS copies, "
    "count(*) FILTER (WHERE type = 'click') AS clicks, count(DISTINCT catalog_number) AS items, "
    "min(created_at) AS first_at, max(created_at) AS last_at FROM log GROUP BY ALL"
)
USAGE_ITEM_ENGAGEMENT_SQL = (
    f"WITH {_LOG_CTE}, g AS (SELECT catalog_number, count(*) AS events, count(DISTINCT title) AS reports, "
    "count(DISTINCT section) AS sections, max(created_at) AS last_at FROM log WHERE catalog_number IS NOT NULL "
    "GROUP BY ALL) SELECT *, CAST(row_number() OVER (ORDER BY events DESC, catalog_number ASC) AS INTEGER) AS rank "
    "FROM g"
)
USAGE_DAILY_COUNTS_SQL = (
    f"WITH {_LOG_CTE} SELECT CAST(created_at AS DATE) AS day, section, count(*) FILTER (WHERE type = 'copy') AS copies, "
    "count(*) FILTER (WHERE type = 'click') AS clicks, count(DISTINCT catalog_number) AS items FROM log GROUP BY ALL"
)

"""How the brands of a portfolio change between the report months it was recorded in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.operators.common import PID
from demandlens.operators.scope import choose_brand_level

MONTH = (PID, "report_month")


def brand_drift(snapshots: DataFrame) -> DataFrame:
    """Brands whose level or items differ from the portfolio's previous recorded month.

    Each item's membership is sent to its own month and to the next recorded
    one, so one aggregation by item compares the two months without a join of
    the snapshots with themselves.  Repeated rows count once.
    """
    rows = snapshots.select(*MONTH, "report_key", "level5", "level6").distinct()
    levels = choose_brand_level(rows.withColumn("_override", F.lit(False)), keys=MONTH)
    w = Window.partitionBy(PID).orderBy("report_month")
    months = levels.select(
        *MONTH, "brand_level",
        F.lag("report_month").over(w).alias("prev_month"),
        F.lag("brand_level").over(w).alias("prev_level"),
        F.lead("report_month").over(w).alias("_next_month"),
    )
    brand = F.when(F.col("brand_level") == "level6", F.col("level6")).otherwise(F.col("level5"))
    seen = F.array(
        F.struct("report_month", F.lit(True).alias("now")),
        F.struct(F.col("_next_month").alias("report_month"), F.lit(False).alias("now")),
    )
    members = rows.join(months, list(MONTH)).select(PID, brand.alias("brand"), "report_key", F.explode(seen).alias("seen"))
    items = (
        members.filter(F.col("seen.report_month").isNotNull())
        .groupBy(PID, F.col("seen.report_month").alias("report_month"), "brand", "report_key")
        .agg(F.bool_or("seen.now").alias("now"), F.bool_or(~F.col("seen.now")).alias("before"))
    )
    changes = items.groupBy(*MONTH, "brand").agg(
        F.count_if("now").alias("items"),
        F.count_if(F.col("now") & ~F.col("before")).alias("joined"),
        F.count_if(F.col("before") & ~F.col("now")).alias("gone"),
    )
    changed = (F.col("prev_level") != F.col("brand_level")) | (F.col("joined") + F.col("gone") > 0)
    return changes.join(months, list(MONTH)).filter(F.col("prev_month").isNotNull() & changed).select(
        *MONTH, "brand", "prev_month", "prev_level", "brand_level", "items", "joined", "gone"
    )


# Reference SQL (DuckDB) for the tests.
PORTFOLIO_BRAND_DRIFT_SQL = """
WITH levels AS (
    SELECT portfolio_id, report_month,
           CASE WHEN count(DISTINCT level5) + max(CASE WHEN level5 IS NULL THEN 1 ELSE 0 END) < 10
                THEN 'level6' ELSE 'level5' END AS brand_level
    FROM scope_snapshots GROUP BY ALL
), months AS (
    SELECT *, lag(report_month) OVER w AS prev_month, lag(brand_level) OVER w AS prev_level
    FROM levels WINDOW w AS (PARTITION BY portfolio_id ORDER BY report_month)
), members AS (
    SELECT DISTINCT portfolio_id, report_month, report_key,
           CASE WHEN brand_level = 'level6' THEN level6 ELSE level5 END AS brand
    FROM scope_snapshots JOIN levels USING (portfolio_id, report_month)
), brands AS (
    SELECT m.*, b.brand FROM months m JOIN members b
    ON b.portfolio_id = m.portfolio_id AND b.report_month IN (m.report_month, m.prev_month)
    WHERE m.prev_month IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT b.*, x.report_key,
           bool_or(x.report_month = b.report_month) AS now, bool_or(x.report_month = b.prev_month) AS before
    FROM brands b JOIN members x ON x.portfolio_id = b.portfolio_id AND x.brand IS NOT DISTINCT FROM b.brand
    AND x.report_month IN (b.report_month, b.prev_month) GROUP BY ALL
)
SELECT portfolio_id, report_month, brand, prev_month, prev_level, brand_level,
       count(*) FILTER (WHERE now) AS items, count(*) FILTER (WHERE now AND NOT before) AS joined,
       count(*) FILTER (WHERE before AND NOT now) AS gone
FROM pairs GROUP BY ALL HAVING prev_level <> brand_level OR joined + gone > 0
"""

"""Reading the metric history: latest rows, recorded accuracy and class migration.

The history holds monthly slices of the scored item panel written by earlier
report runs.  Reruns leave more than one row per ``(portfolio, month, item)``;
the latest written row wins.  Older slices lack the segment and change
columns, which stay NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions import sqltext as _q
from demandlens.functions.expr import accuracy, minus
from demandlens.sources.schemas import HISTORY_COLUMNS

SLICE_KEY = ("portfolio_id", "month", "report_key")


def history_latest(history: DataFrame) -> DataFrame:
    """One row per ``(portfolio, month, item)``: the one with the largest ``written_at``.

    A window keyed by the slice and item, so the hot item spreads over its
    many ``(portfolio, month)`` keys; ties on ``written_at`` keep any one row.
    """
    w = Window.partitionBy(*SLICE_KEY).orderBy(F.col("written_at").desc())
    return history.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).select(*HISTORY_COLUMNS)


def history_accuracy_trend(latest: DataFrame) -> DataFrame:
    """Recorded accuracy and value added per portfolio and report month."""
    g = latest.groupBy("portfolio_id", "month").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum("actual"), F.lit(0.0)).alias("actual"),
        F.coalesce(F.sum("df_abs_err"), F.lit(0.0)).alias("df_abs_err"),
        F.coalesce(F.sum("stat_abs_err"), F.lit(0.0)).alias("stat_abs_err"),
    )
    return (
        g.withColumn("df_acc", accuracy("df_abs_err", "actual", floored=False))
        .withColumn("stat_acc", accuracy("stat_abs_err", "actual", floored=False))
        .withColumn("fva", minus("df_acc", "stat_acc"))
    )


def history_segment_migration(latest: DataFrame) -> DataFrame:
    """Items moving between variability classes from one recorded month to the next, per portfolio.

    An equi-join of each item-month to the same item one calendar month
    earlier; both sides need a segment.
    """
    seg = latest.filter(F.col("segment").isNotNull()).select("portfolio_id", "report_key", "month", "segment")
    cur = seg.alias("c")
    prev = seg.select(
        "portfolio_id", "report_key", F.add_months("month", 1).alias("month"), F.col("segment").alias("from_segment")
    ).alias("p")
    joined = cur.join(
        prev,
        (F.col("c.portfolio_id") == F.col("p.portfolio_id"))
        & (F.col("c.report_key") == F.col("p.report_key"))
        & (F.col("c.month") == F.col("p.month")),
        "inner",
    )
    return joined.groupBy(
        F.col("c.portfolio_id").alias("portfolio_id"), F.col("c.month").alias("month"),
        F.col("p.from_segment").alias("from_segment"), F.col("c.segment").alias("to_segment"),
    ).agg(F.count(F.lit(1)).alias("items"))


# Reference SQL (DuckDB) for the tests.  Ties on written_at are open, so the
# reference keeps rows whose written_at is the slice's largest, and tests
# compare only where that is unique.
HISTORY_LATEST_SQL = (
    "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY portfolio_id, month, report_key "
    "ORDER BY written_at DESC) AS _n FROM metric_history) WHERE _n = 1"
)
_LATEST_CTE = (
    "latest AS (SELECT * EXCLUDE (_n) FROM (SELECT *, row_number() OVER (PARTITION BY portfolio_id, month, "
    "report_key ORDER BY written_at DESC) AS _n FROM metric_history) WHERE _n = 1)"
)
HISTORY_ACCURACY_TREND_SQL = (
    f"WITH {_LATEST_CTE}, g AS (SELECT portfolio_id, month, count(*) AS items, coalesce(sum(actual), 0) AS actual, "
    "coalesce(sum(df_abs_err), 0) AS df_abs_err, coalesce(sum(stat_abs_err), 0) AS stat_abs_err FROM latest "
    f"GROUP BY ALL) SELECT *, {_q.acc('df_abs_err', 'actual', False)} AS df_acc, "
    f"{_q.acc('stat_abs_err', 'actual', False)} AS stat_acc, "
    f"{_q.minus(_q.acc('df_abs_err', 'actual', False), _q.acc('stat_abs_err', 'actual', False))} AS fva FROM g"
)
HISTORY_SEGMENT_MIGRATION_SQL = (
    f"WITH {_LATEST_CTE}, s AS (SELECT portfolio_id, report_key, month, segment FROM latest "
    "WHERE segment IS NOT NULL) SELECT c.portfolio_id, c.month, p.segment AS from_segment, c.segment AS to_segment, "
    "count(*) AS items FROM s c JOIN s p ON c.portfolio_id = p.portfolio_id AND c.report_key = p.report_key "
    "AND p.month + INTERVAL 1 MONTH = c.month GROUP BY ALL"
)

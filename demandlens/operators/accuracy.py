"""Accuracy trends independent of the top-item cap: per dataset, country, hierarchy level and portfolio.

Item-location rows are scored row by row (``|actual - forecast|``) and summed,
so errors never cancel; accuracies are unfloored ``1 - error / actual``.  All
of these are plain partial-plus-final aggregations keyed by dataset and month,
so the shuffle carries one row per group per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions import sqltext as _q
from demandlens.functions.expr import accuracy, minus, month_between, month_is, ratio, report_month, stripped
from demandlens.operators.common import PID
from demandlens.operators.rollup import DEFAULT_AS_OF

HIERARCHY_LEVELS = ("sector", "business_unit", "franchise", "product_line")


def closed_scored_rows(demand: DataFrame, as_of=DEFAULT_AS_OF, lags=("df_l2", "stat_l2")) -> DataFrame:
    """Conformed rows of closed months whose actual and ``lags`` are all present."""
    cond = (F.col("month") < F.lit(report_month(as_of))) & F.col("actual").isNotNull()
    for c in lags:
        cond = cond & F.col(c).isNotNull()
    return demand.filter(cond)


def _accuracy_aggs():
    return [
        F.count(F.lit(1)).alias("rows"),
        F.sum("actual").alias("actual"),
        F.sum(F.abs(F.col("actual") - F.col("df_l2"))).alias("df_abs_err"),
        F.sum(F.abs(F.col("actual") - F.col("stat_l2"))).alias("stat_abs_err"),
    ]


def _with_accuracy(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("df_acc", accuracy("df_abs_err", "actual", floored=False))
        .withColumn("stat_acc", accuracy("stat_abs_err", "actual", floored=False))
        .withColumn("fva", minus("df_acc", "stat_acc"))
    )


def dataset_accuracy_trend(demand: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accuracy of both forecasts per dataset and closed month at item-location level."""
    g = closed_scored_rows(demand, as_of).groupBy("dataset", "month").agg(*_accuracy_aggs())
    return _with_accuracy(g)


def location_accuracy(demand: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accuracy per dataset, country and closed month; country trimmed and upper-cased."""
    rows = closed_scored_rows(demand, as_of).withColumn("country", F.upper(stripped("country")))
    return _with_accuracy(rows.groupBy("dataset", "country", "month").agg(*_accuracy_aggs()))


def hierarchy_accuracy_rollup(demand: DataFrame, as_of=DEFAULT_AS_OF, levels=HIERARCHY_LEVELS) -> DataFrame:
    """Accuracy per dataset and month at the total and at every listed hierarchy level, in one table.

    One ``GROUPING SETS`` aggregation: Spark expands each row once per level
    and combines partial sums before the shuffle.  ``grouping()`` tells a
    NULL member apart from the total.
    """
    rows = closed_scored_rows(demand, as_of)
    sets = [["dataset", "month"]] + [["dataset", "month", c] for c in levels]
    g = rows.groupingSets(sets, "dataset", "month", *levels).agg(
        *_accuracy_aggs(), *[F.grouping(c).alias(f"_g_{c}") for c in levels]
    )
    level = F.lit("all")
    value = F.lit(None).cast("string")
    for c in reversed(levels):
        level = F.when(F.col(f"_g_{c}") == 0, F.lit(c)).otherwise(level)
        value = F.when(F.col(f"_g_{c}") == 0, F.col(c)).otherwise(value)
    out = g.select("dataset", "month", level.alias("level"), value.alias("value"),
                   "rows", "actual", "df_abs_err", "stat_abs_err")
    return _with_accuracy(out)


def forecast_lag_accuracy(demand: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Final-forecast accuracy at the lag-2, lag-1 and lag-0 snapshots per dataset and closed month."""
    lags = ("df_l2", "df_l1", "df_l0")
    g = closed_scored_rows(demand, as_of, lags).groupBy("dataset", "month").agg(
        F.sum("actual").alias("actual"),
        *[F.sum(F.abs(F.col("actual") - F.col(c))).alias(f"_err_{c}") for c in lags],
    )
    return g.select(
        "dataset", "month", "actual",
        *[accuracy(f"_err_{c}", "actual", floored=False).alias("acc_" + c.split("_")[1]) for c in lags],
    )


def portfolio_accuracy_summary(errors: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each portfolio's accuracy, value added and bias per month over the last twelve closed months."""
    g = (
        errors.filter(month_between("month", as_of, -12, -1))
        .groupBy(PID, "month")
        .agg(
            F.count_distinct("report_key").alias("items"),
            F.sum("actual").alias("actual"),
            F.sum("df_l2").alias("df_l2"),
            F.sum("df_abs_err").alias("df_abs_err"),
            F.sum("stat_abs_err").alias("stat_abs_err"),
        )
    )
    return (
        g.withColumn("df_acc", accuracy("df_abs_err", "actual", floored=False))
        .withColumn("stat_acc", accuracy("stat_abs_err", "actual", floored=False))
        .withColumn("fva", minus("df_acc", "stat_acc"))
        .withColumn("bias", ratio(F.col("actual") - F.col("df_l2"), "actual"))
    )


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def portfolio_accuracy_quantiles(panel: DataFrame, as_of=DEFAULT_AS_OF, qs=QUANTILES, precision: int = 10000) -> DataFrame:
    """Approximate quantiles of item accuracy in each portfolio's last closed month.

    ``percentile_approx`` keeps a bounded sketch per portfolio, so the cost
    does not grow with the number of items; each value is an input value
    within ``1/precision`` of the asked rank.
    """
    rows = panel.filter(month_is("month", as_of, -1) & F.col("df_acc").isNotNull())
    g = rows.groupBy(PID).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("df_acc", list(qs), precision).alias("_values"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_values").alias("v"))
    return g.select(PID, "n", F.explode(pairs).alias("_p")).select(
        PID, F.col("_p.q").alias("q"), "n", F.col("_p.v").alias("df_acc")
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Item counts and volume per demand-variability class, with their shares of the portfolio.

    ``segments`` carries ``total_actual``: the item's summed actual over the
    segment window (mean times the number of rows).
    """
    g = segments.groupBy(PID, "segment").agg(
        F.count(F.lit(1)).alias("items"), F.sum("total_actual").alias("volume")
    )
    whole = Window.partitionBy(PID)
    return g.select(
        PID, "segment", "items",
        (F.col("items") / F.sum("items").over(whole)).alias("item_share"),
        "volume",
        ratio("volume", F.sum("volume").over(whole)).alias("volume_share"),
    )


# Reference SQL (DuckDB) for the tests.
_CLOSED = (
    "closed AS (SELECT * FROM conformed WHERE month < " + _q.month(0)
    + " AND actual IS NOT NULL AND df_l2 IS NOT NULL AND stat_l2 IS NOT NULL)"
)
_ACC_COLS = (
    "count(*) AS rows, sum(actual) AS actual, sum(abs(actual - df_l2)) AS df_abs_err, "
    "sum(abs(actual - stat_l2)) AS stat_abs_err"
)
_ACC_OUT = (
    f"{_q.acc('df_abs_err', 'actual', False)} AS df_acc, {_q.acc('stat_abs_err', 'actual', False)} AS stat_acc, "
    f"{_q.minus(_q.acc('df_abs_err', 'actual', False), _q.acc('stat_abs_err', 'actual', False))} AS fva"
)
CONFORMED_ONLY = (
    "conformed AS (SELECT * EXCLUDE (sales_date), CAST(date_trunc('month', sales_date) AS DATE) AS month "
    "FROM demand WHERE dataset IS NOT NULL AND sales_date IS NOT NULL)"
)
DATASET_ACCURACY_TREND_SQL = (
    f"WITH {CONFORMED_ONLY}, {_CLOSED}, g AS (SELECT dataset, month, {_ACC_COLS} FROM closed GROUP BY ALL) "
    f"SELECT *, {_ACC_OUT} FROM g"
)
LOCATION_ACCURACY_SQL = (
    f"WITH {CONFORMED_ONLY}, {_CLOSED}, g AS (SELECT dataset, upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS country, month, {_ACC_COLS} "
    f"FROM closed GROUP BY ALL) SELECT *, {_ACC_OUT} FROM g"
)
HIERARCHY_ACCURACY_ROLLUP_SQL = (
    f"WITH {CONFORMED_ONLY}, {_CLOSED}, g AS ("
    f"SELECT dataset, month, 'all' AS level, CAST(NULL AS VARCHAR) AS value, {_ACC_COLS} FROM closed GROUP BY ALL "
    + " ".join(
        f"UNION ALL SELECT dataset, month, '{c}' AS level, {c} AS value, {_ACC_COLS} FROM closed GROUP BY ALL"
        for c in HIERARCHY_LEVELS
    )
    + f") SELECT *, {_ACC_OUT} FROM g"
)
FORECAST_LAG_ACCURACY_SQL = (
    f"WITH {CONFORMED_ONLY}, lagged AS (SELECT * FROM conformed WHERE month < {_q.month(0)} AND actual IS NOT NULL "
    "AND df_l2 IS NOT NULL AND df_l1 IS NOT NULL AND df_l0 IS NOT NULL), "
    "g AS (SELECT dataset, month, sum(actual) AS actual, sum(abs(actual - df_l2)) AS e2, sum(abs(actual - df_l1)) AS e1, "
    "sum(abs(actual - df_l0)) AS e0 FROM lagged GROUP BY ALL) "
    f"SELECT dataset, month, actual, {_q.acc('e2', 'actual', False)} AS acc_l2, {_q.acc('e1', 'actual', False)} AS acc_l1, "
    f"{_q.acc('e0', 'actual', False)} AS acc_l0 FROM g"
)


def _portfolio_sql():
    from demandlens.operators.brands import BRAND_CTES

    summary = (
        f"WITH {BRAND_CTES}, s AS (SELECT portfolio_id, month, count(DISTINCT report_key) AS items, "
        "sum(actual) AS actual, sum(df_l2) AS df_l2, sum(df_abs_err) AS df_abs_err, sum(stat_abs_err) AS stat_abs_err "
        f"FROM errors WHERE {_q.between('month', -12, -1)} GROUP BY ALL) SELECT *, {_ACC_OUT}, "
        f"{_q.ratio('actual - df_l2', 'actual')} AS bias FROM s"
    )
    segments = (
        f"WITH {BRAND_CTES}, x AS (SELECT s.portfolio_id, s.report_key, s.segment, sum(b.actual) AS total FROM base b "
        "JOIN seg s ON s.portfolio_id = b.portfolio_id AND s.report_key IS NOT DISTINCT FROM b.report_key "
        f"WHERE {_q.between('b.month', -11, 0)} GROUP BY ALL), "
        "g AS (SELECT portfolio_id, segment, count(*) AS items, sum(total) AS volume FROM x GROUP BY ALL) "
        "SELECT portfolio_id, segment, items, items / sum(items) OVER (PARTITION BY portfolio_id) AS item_share, "
        f"volume, {_q.ratio('volume', 'sum(volume) OVER (PARTITION BY portfolio_id)')} AS volume_share FROM g"
    )
    return summary, segments


PORTFOLIO_ACCURACY_SUMMARY_SQL, SEGMENT_SUMMARY_SQL = _portfolio_sql()

"""Item forecast metrics: errors, accuracy, value added, variability and trends.

``f`` below stands for each of the final demand forecast (``df``) and the
statistical forecast (``stat``); accuracy always uses the lag-2 snapshot.
Every window here is keyed by ``(portfolio, item)`` or runs on item-level
results that the top-item cap bounds per portfolio.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.expr import accuracy, month_between, ratio
from demandlens.operators.common import PID
from demandlens.functions import sqltext as _q
from demandlens.operators.rollup import DEFAULT_AS_OF, ROLLUP_CTES, capped_rollup

FORECASTS = ("df", "stat")
ITEM = (PID, "report_key")


def forecast_errors(rollup: DataFrame, top: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Score each capped rollup row: errors, absolute errors, floored accuracies, bias and FVA."""
    capped = capped_rollup(rollup, top, as_of)
    out = capped.select(
        PID, "franchise", "report_key", "level7", "brand", "month",
        "actual", "df_l2", "stat_l2", "df_fcst", "stat_fcst", "blended",
    )
    for f in FORECASTS:
        out = out.withColumn(f"{f}_err", F.col("actual") - F.col(f"{f}_l2"))
    for f in FORECASTS:
        out = out.withColumn(f"{f}_abs_err", F.abs(F.col(f"{f}_err")))
    for f in FORECASTS:
        out = out.withColumn(f"{f}_acc", accuracy(f"{f}_abs_err", "actual"))
    return out.withColumn("bias_units", F.col("df_err")).withColumn("fva", F.col("df_acc") - F.col("stat_acc"))


def item_month(errors: DataFrame) -> DataFrame:
    """Errors summed to ``(portfolio, item, month)`` across hierarchy paths.

    Absolute errors are summed, so errors of different paths do not cancel;
    accuracies are recomputed from the sums.  Labels are the smallest non-NULL values.
    """
    sums = ("actual", "df_l2", "stat_l2", "df_fcst", "stat_fcst", "blended", "df_abs_err", "stat_abs_err")
    base = errors.groupBy(PID, "report_key", "month").agg(
        F.min("franchise").alias("franchise"),
        F.min("level7").alias("level7"),
        F.min("brand").alias("brand"),
        *[F.sum(c).alias(c) for c in sums],
    )
    for f in FORECASTS:
        base = base.withColumn(f"{f}_acc", accuracy(f"{f}_abs_err", "actual"))
    return (
        base.withColumn("fva", F.col("df_acc") - F.col("stat_acc"))
        .withColumn("bias_units", F.col("actual") - F.col("df_l2"))
        .withColumn("fcst_change", F.abs(F.col("df_l2") - F.col("df_fcst")))
    )


def _with_segment(stats: DataFrame, x_max: float = 0.4, y_max: float = 1.0) -> DataFrame:
    """X when ``cv <= 0.4``, Y when ``cv <= 1``, otherwise Z, which includes an undefined or infinite ``cv``."""
    return stats.withColumn("cv", ratio("sd_actual", "mean_actual")).withColumn(
        "segment",
        F.when(F.col("cv") <= x_max, F.lit("X")).when(F.col("cv") <= y_max, F.lit("Y")).otherwise(F.lit("Z")),
    )


def xyz_segments(panel: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Demand-variability class per item over ``M-11 .. M0``.

    ``cv`` is the sample standard deviation over the mean of ``actual``
    (missing months are not filled).
    """
    return _with_segment(
        panel.filter(month_between("month", as_of, -11, 0))
        .groupBy(*ITEM)
        .agg(
            F.avg("actual").alias("mean_actual"),
            F.stddev_samp("actual").alias("sd_actual"),
            F.sum("actual").alias("total_actual"),
        )
    )


DELTAS = (("df_acc", "df_acc_inc"), ("stat_acc", "stat_acc_inc"),
          ("df_abs_err", "df_err_inc"), ("stat_abs_err", "stat_err_inc"))


def with_deltas(panel: DataFrame) -> DataFrame:
    """Adds current minus previous value for each of ``DELTAS``; gaps are skipped, not filled."""
    w = Window.partitionBy(*ITEM).orderBy("month")
    for c, name in DELTAS:
        panel = panel.withColumn(name, F.col(c) - F.lag(c).over(w))
    return panel


def error_deltas(panel: DataFrame) -> DataFrame:
    """Change in both accuracies and absolute errors since the item's previous month present."""
    out = with_deltas(panel.select(*ITEM, "month", "df_acc", "stat_acc", "df_abs_err", "stat_abs_err"))
    return out.select(*ITEM, "month", "df_acc_inc", "stat_acc_inc", "df_err_inc", "stat_err_inc")


TRAILING_SUMS = ("actual", "df_l2", "stat_l2", "df_abs_err", "stat_abs_err")
SHARED_SUMS = ("actual", "df_abs_err", "stat_abs_err")


def _with_kpis(items: DataFrame) -> DataFrame:
    """Shares, error ratio, bias, accuracy and FVA from an item's ``*_3m`` and its portfolio's ``*_all`` sums."""
    out = items.withColumn("orders_share", ratio("actual_3m", "actual_all"))
    for f in FORECASTS:
        out = out.withColumn(f"{f}_err_share", ratio(f"{f}_abs_err_3m", f"{f}_abs_err_all"))
    out = out.withColumn("err_ratio", ratio("df_err_share", "orders_share"))
    for f in FORECASTS:
        out = out.withColumn(f"{f}_bias_3m", ratio(F.col("actual_3m") - F.col(f"{f}_l2_3m"), "actual_3m"))
    for f in FORECASTS:
        out = out.withColumn(f"{f}_acc_3m", accuracy(f"{f}_abs_err_3m", "actual_3m"))
    return out.withColumn("fva_3m", F.col("df_acc_3m") - F.col("stat_acc_3m"))


def trailing_kpis(panel: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per item over the last three closed months: shares, error ratio, bias, accuracy, FVA.

    Shares are relative to the panel's items.  The portfolio totals come from
    a window over item-level rows, which the top-item cap bounds.
    """
    items = (
        panel.filter(month_between("month", as_of, -3, -1))
        .groupBy(*ITEM)
        .agg(*[F.sum(c).alias(f"{c}_3m") for c in TRAILING_SUMS])
    )
    whole = Window.partitionBy(PID)
    return _with_kpis(items.withColumns({f"{c}_all": F.sum(f"{c}_3m").over(whole) for c in SHARED_SUMS})).select(
        *ITEM, "actual_3m", "orders_share", "df_err_share", "stat_err_share", "err_ratio",
        "df_bias_3m", "stat_bias_3m", "df_acc_3m", "stat_acc_3m", "fva_3m",
    )


TRAILING_COLUMNS = (
    "orders_share", "df_err_share", "err_ratio", "df_bias_3m", "stat_bias_3m", "df_acc_3m", "stat_acc_3m", "fva_3m",
)
PANEL_COLUMNS = (
    PID, "report_key", "month", "franchise", "level7", "brand", "actual", "df_l2", "stat_l2", "df_fcst",
    "stat_fcst", "blended", "df_abs_err", "stat_abs_err", "df_acc", "stat_acc", "fva", "bias_units",
    "fcst_change", "segment", "df_acc_inc", "stat_acc_inc", "df_err_inc", "stat_err_inc",
) + TRAILING_COLUMNS


def scored_panel(errors: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The item x month table carrying every item metric.

    Segments and three-month sums are windows over an item's months, and the
    totals one window over the portfolio, which the top-item cap bounds; no
    result is joined back.  Trailing KPIs land only on rows of ``M-3 .. M-1``.
    """
    item, whole = Window.partitionBy(*ITEM), Window.partitionBy(PID)
    in_year = month_between("month", as_of, -11, 0)
    in_quarter = month_between("month", as_of, -3, -1)
    year_actual = F.when(in_year, F.col("actual"))
    recent = lambda c, w: F.sum(F.when(in_quarter, F.col(c))).over(w)
    panel = with_deltas(item_month(errors)).withColumns({
        "mean_actual": F.avg(year_actual).over(item),
        "sd_actual": F.stddev_samp(year_actual).over(item),
        "_year_months": F.count_if(in_year).over(item),
        **{f"{c}_3m": recent(c, item) for c in TRAILING_SUMS},
        **{f"{c}_all": recent(c, whole) for c in SHARED_SUMS},
    })
    only_when = {"segment": F.col("_year_months") > 0, **{c: in_quarter for c in TRAILING_COLUMNS}}
    return _with_kpis(_with_segment(panel)).select(
        *[F.when(only_when[c], F.col(c)).alias(c) if c in only_when else F.col(c) for c in PANEL_COLUMNS]
    )


def fidelity_scores(rollup: DataFrame, as_of=DEFAULT_AS_OF, horizon: int = 6) -> DataFrame:
    """Forecast instability per rollup row in ``M0 .. M+horizon``: ``|df_l1 - df_l0|`` truncated to a whole number."""
    return rollup.filter(month_between("month", as_of, 0, horizon)).select(
        PID, "franchise", "report_key", "level7", "brand", "month",
        F.abs(F.col("df_l1") - F.col("df_l0")).cast("long").alias("fidelity"),
    )


# Reference SQL (DuckDB) for the tests.
_ERRORS_CTE = (
    "errors AS (SELECT portfolio_id, franchise, report_key, level7, brand, month, actual, df_l2, stat_l2, df_fcst, "
    "stat_fcst, blended, actual - df_l2 AS df_err, actual - stat_l2 AS stat_err, abs(actual - df_l2) AS df_abs_err, "
    "abs(actual - stat_l2) AS stat_abs_err, "
    f"{_q.acc('abs(actual - df_l2)', 'actual')} AS df_acc, {_q.acc('abs(actual - stat_l2)', 'actual')} AS stat_acc, "
    f"actual - df_l2 AS bias_units, {_q.acc('abs(actual - df_l2)', 'actual')} - "
    f"{_q.acc('abs(actual - stat_l2)', 'actual')} AS fva FROM capped)"
)
_BASE_CTE = (
    "base0 AS (SELECT portfolio_id, report_key, month, min(franchise) AS franchise, min(level7) AS level7, "
    "min(brand) AS brand, sum(actual) AS actual, sum(df_l2) AS df_l2, sum(stat_l2) AS stat_l2, "
    "sum(df_fcst) AS df_fcst, sum(stat_fcst) AS stat_fcst, sum(blended) AS blended, sum(df_abs_err) AS df_abs_err, "
    "sum(stat_abs_err) AS stat_abs_err FROM errors GROUP BY portfolio_id, report_key, month), "
    f"base AS (SELECT *, {_q.acc('df_abs_err', 'actual')} AS df_acc, {_q.acc('stat_abs_err', 'actual')} AS stat_acc, "
    f"{_q.acc('df_abs_err', 'actual')} - {_q.acc('stat_abs_err', 'actual')} AS fva, actual - df_l2 AS bias_units, "
    "abs(df_l2 - df_fcst) AS fcst_change FROM base0)"
)
_SEG_CTE = (
    "seg0 AS (SELECT portfolio_id, report_key, avg(actual) AS mean_actual, stddev_samp(actual) AS sd_actual "
    "FROM base WHERE " + _q.between("month", -11, 0) + " GROUP BY portfolio_id, report_key), "
    f"seg1 AS (SELECT *, {_q.ratio('sd_actual', 'mean_actual')} AS cv FROM seg0), "
    "seg AS (SELECT *, CASE WHEN cv <= 0.4 THEN 'X' WHEN cv <= 1 THEN 'Y' ELSE 'Z' END AS segment FROM seg1)"
)
_DELTA_CTE = (
    "deltas AS (SELECT *, "
    + ", ".join(
        f"{c} - lag({c}) OVER (PARTITION BY portfolio_id, report_key ORDER BY month) AS {n}"
        for c, n in DELTAS
    )
    + " FROM base)"
)
_TRAIL_CTE = (
    "trail0 AS (SELECT portfolio_id, report_key, sum(actual) AS actual_3m, sum(df_l2) AS df_l2_3m, "
    "sum(stat_l2) AS stat_l2_3m, sum(df_abs_err) AS df_abs_err_3m, sum(stat_abs_err) AS stat_abs_err_3m "
    "FROM base WHERE " + _q.between("month", -3, -1) + " GROUP BY portfolio_id, report_key), "
    "trail1 AS (SELECT *, "
    + _q.ratio("actual_3m", "sum(actual_3m) OVER (PARTITION BY portfolio_id)") + " AS orders_share, "
    + _q.ratio("df_abs_err_3m", "sum(df_abs_err_3m) OVER (PARTITION BY portfolio_id)") + " AS df_err_share, "
    + _q.ratio("stat_abs_err_3m", "sum(stat_abs_err_3m) OVER (PARTITION BY portfolio_id)") + " AS stat_err_share, "
    + _q.ratio("actual_3m - df_l2_3m", "actual_3m") + " AS df_bias_3m, "
    + _q.ratio("actual_3m - stat_l2_3m", "actual_3m") + " AS stat_bias_3m, "
    + _q.acc("df_abs_err_3m", "actual_3m") + " AS df_acc_3m, "
    + _q.acc("stat_abs_err_3m", "actual_3m") + " AS stat_acc_3m FROM trail0), "
    "trail AS (SELECT portfolio_id, report_key, actual_3m, orders_share, df_err_share, stat_err_share, "
    + _q.ratio("df_err_share", "orders_share") + " AS err_ratio, df_bias_3m, stat_bias_3m, df_acc_3m, stat_acc_3m, "
    "df_acc_3m - stat_acc_3m AS fva_3m FROM trail1)"
)
_PANEL_CTE = (
    "panel AS (SELECT "
    + ", ".join(
        ("s.segment" if c == "segment" else (f"t.{c}" if c in TRAILING_COLUMNS else f"b.{c}")) for c in PANEL_COLUMNS
    )
    + " FROM deltas b LEFT JOIN seg s ON s.portfolio_id = b.portfolio_id AND s.report_key IS NOT DISTINCT FROM "
    "b.report_key LEFT JOIN trail t ON t.portfolio_id = b.portfolio_id AND t.report_key IS NOT DISTINCT FROM "
    "b.report_key AND " + _q.between("b.month", -3, -1) + ")"
)
PANEL_CTES = ", ".join([ROLLUP_CTES, _ERRORS_CTE, _BASE_CTE, _SEG_CTE, _DELTA_CTE, _TRAIL_CTE, _PANEL_CTE])

FORECAST_ERRORS_SQL = f"WITH {PANEL_CTES} SELECT * EXCLUDE (blended) FROM errors"
XYZ_SEGMENTS_SQL = f"WITH {PANEL_CTES} SELECT * FROM seg"
ERROR_DELTAS_SQL = (
    f"WITH {PANEL_CTES} SELECT portfolio_id, report_key, month, df_acc_inc, stat_acc_inc, df_err_inc, stat_err_inc "
    "FROM deltas"
)
TRAILING_KPIS_SQL = f"WITH {PANEL_CTES} SELECT * FROM trail"
SCORED_PANEL_SQL = f"WITH {PANEL_CTES} SELECT * FROM panel"
FIDELITY_SCORES_SQL = (
    f"WITH {ROLLUP_CTES} SELECT portfolio_id, franchise, report_key, level7, brand, month, "
    "CAST(trunc(abs(df_l1 - df_l0)) AS BIGINT) AS fidelity FROM rollup WHERE " + _q.between("month", 0, 6)
)

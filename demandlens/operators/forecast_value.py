"""What each forecasting step is worth: planners' changes, forecast errors in money, and the plain repeat of last year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions import sqltext as _q
from demandlens.functions.expr import month_between
from demandlens.operators.accuracy import CONFORMED_ONLY, closed_scored_rows
from demandlens.operators.brands import BRAND_CTES
from demandlens.operators.common import PID
from demandlens.operators.rollup import DEFAULT_AS_OF
from demandlens.operators.scope import SCOPE_CTES, report_key_column, scope_matches


def override_effect(panel: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Where changes to the statistical forecast helped or hurt in the last twelve closed months.

    Per portfolio, variability class and direction of the change.  ``saved_units``
    is the error that the changes saved; it is negative where they did harm.
    """
    rows = panel.filter(month_between("month", as_of, -12, -1))
    change = F.col("df_l2") - F.col("stat_l2")
    direction = F.when(change > 0, "up").when(change < 0, "down").otherwise("none")
    saved = F.col("stat_abs_err") - F.col("df_abs_err")
    return rows.groupBy(PID, "segment", direction.alias("direction")).agg(
        F.count("*").alias("item_months"),
        F.count_if(saved > 0).alias("helped"),
        F.count_if(saved < 0).alias("hurt"),
        F.sum(F.abs(change)).alias("changed_units"),
        F.sum(saved).alias("saved_units"),
    )


def recommended_forecast(panel: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each item's coming months with both forecasts weighted by how well they served it in the last twelve closed months.

    The weight makes the squared error of the mix smallest.  Written with the gap
    between both forecasts, that is one quotient of two sums per item, held between
    0 and 1.  Without a gap in any closed month the final forecast stands.
    """
    gap = F.col("df_l2") - F.col("stat_l2")
    best = F.col("_pull") / F.col("_gap")
    weights = panel.filter(month_between("month", as_of, -12, -1)).groupBy(F.col(PID).alias("_pid"), F.col("report_key").alias("_key")).agg(
        F.count("*").alias("closed_months"),
        F.sum((F.col("actual") - F.col("stat_l2")) * gap).alias("_pull"), F.sum(gap * gap).alias("_gap"),
    )
    weights = weights.withColumn("weight", F.when(F.col("_gap") > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), best))).otherwise(1.0))
    coming = panel.filter(month_between("month", as_of, 0, 12))
    mixed = coming.join(weights, (F.col(PID) == F.col("_pid")) & F.col("report_key").eqNullSafe(F.col("_key")), "left")
    weight = F.coalesce("weight", F.lit(1.0))
    return mixed.select(
        PID, "report_key", "month", F.coalesce("closed_months", F.lit(0)).alias("closed_months"), weight.alias("weight"),
        "df_fcst", "stat_fcst", (weight * F.col("df_fcst") + (1 - weight) * F.col("stat_fcst")).alias("recommended"),
    )


def error_cost(demand: DataFrame, portfolios: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each portfolio item's forecast errors of the last three closed months in money.

    ``over_cost`` is stock forecast but not ordered, ``under_cost`` orders not
    forecast, ``stat_cost`` what the statistical forecast alone would have missed.
    Every demand row is priced by itself, so errors never cancel; quantities stay
    in stored units, as that is what the price is for.
    """
    whole = F.col("actual").isNotNull() & F.col("df_l2").isNotNull() & F.col("stat_l2").isNotNull() & F.col("asp").isNotNull()
    rows = scope_matches(demand.filter(month_between("month", as_of, -3, -1) & whole), portfolios)
    miss = F.col("df_l2") - F.col("actual")
    return rows.groupBy(PID, report_key_column(F.col("report_level")).alias("report_key")).agg(
        F.sum(F.when(miss > 0, F.col("asp") * miss).otherwise(0.0)).alias("over_cost"),
        F.sum(F.when(miss < 0, -F.col("asp") * miss).otherwise(0.0)).alias("under_cost"),
        F.sum(F.col("asp") * F.abs(F.col("actual") - F.col("stat_l2"))).alias("stat_cost"),
        F.coalesce(F.sum("actual_value"), F.lit(0.0)).alias("order_value"),
    )


def naive_benchmark(demand: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Both forecasts against repeating last year's orders, per dataset, franchise and month.

    Orders are summed per item and country; each such series is its own forecast a
    year later.  Last year's sums are moved on by twelve months and added up with
    this year's in one aggregation, so no series is joined to itself.
    """
    series = ["dataset", "franchise", "country", "catalog_number", "month"]
    sums = closed_scored_rows(demand, as_of).groupBy(*series).agg(*[F.sum(c).alias(c) for c in ("actual", "df_l2", "stat_l2")])
    years = F.explode(F.array(F.struct(F.col("month"), F.lit(True).alias("now")), F.struct(F.add_months("month", 12).alias("month"), F.lit(False).alias("now"))))
    moved = sums.withColumn("_y", years).withColumn("month", F.col("_y.month"))
    now = F.col("_y.now")
    both = moved.groupBy(*series).agg(
        *[F.max(F.when(now, F.col(c))).alias(c) for c in ("actual", "df_l2", "stat_l2")], F.max(F.when(~now, F.col("actual"))).alias("naive")
    ).filter("actual is not null and naive is not null")
    errors = {"naive": "naive", "stat": "stat_l2", "df": "df_l2"}
    found = both.groupBy("dataset", "franchise", "month").agg(
        F.count("*").alias("series"), F.sum("actual").alias("actual"),
        *[F.sum(F.abs(F.col("actual") - F.col(c))).alias(f"{n}_abs_err") for n, c in errors.items()],
    )
    least = F.least(*[f"{n}_abs_err" for n in errors])
    return found.withColumn("best", F.when(F.col("naive_abs_err") == least, "naive").when(F.col("stat_abs_err") == least, "stat").otherwise("df"))


# Reference SQL (DuckDB) for the tests.
_PAST, _COMING = _q.between("month", -12, -1), _q.between("month", 0, 12)
OVERRIDE_EFFECT_SQL = (
    f"WITH {BRAND_CTES} SELECT portfolio_id, segment, CASE WHEN df_l2 > stat_l2 THEN 'up' WHEN df_l2 < stat_l2 THEN 'down' "
    "ELSE 'none' END AS direction, count(*) AS item_months, count(*) FILTER (WHERE df_abs_err < stat_abs_err) AS helped, "
    "count(*) FILTER (WHERE df_abs_err > stat_abs_err) AS hurt, sum(abs(df_l2 - stat_l2)) AS changed_units, "
    f"sum(stat_abs_err - df_abs_err) AS saved_units FROM panel WHERE {_PAST} GROUP BY ALL"
)
RECOMMENDED_FORECAST_SQL = (
    f"WITH {BRAND_CTES}, w AS (SELECT portfolio_id, report_key, count(*) AS n, sum((df_l2 - stat_l2) * (df_l2 - stat_l2)) AS g, "
    f"sum((actual - stat_l2) * (df_l2 - stat_l2)) AS p FROM panel WHERE {_PAST} GROUP BY ALL), "
    "r AS (SELECT f.portfolio_id, f.report_key, f.month, coalesce(n, 0) AS closed_months, "
    "CASE WHEN coalesce(g, 0) = 0 THEN 1.0 WHEN p < 0 THEN 0.0 WHEN p > g THEN 1.0 ELSE p / g END AS weight, df_fcst, stat_fcst "
    "FROM panel f LEFT JOIN w ON f.portfolio_id = w.portfolio_id AND f.report_key IS NOT DISTINCT FROM w.report_key "
    f"WHERE {_COMING}) SELECT *, weight * df_fcst + (1 - weight) * stat_fcst AS recommended FROM r"
)
ERROR_COST_SQL = (
    "WITH " + SCOPE_CTES.replace("c.level7, c.month,", "c.level7, c.month, c.asp, c.actual_value,").replace("p.convert_uom = 1", "false")
    + " SELECT portfolio_id, report_key, sum(asp * greatest(df_l2 - actual, 0)) AS over_cost, "
    "sum(asp * greatest(actual - df_l2, 0)) AS under_cost, sum(asp * abs(actual - stat_l2)) AS stat_cost, "
    f"coalesce(sum(actual_value), 0) AS order_value FROM scoped WHERE {_q.between('month', -3, -1)} AND actual IS NOT NULL "
    "AND df_l2 IS NOT NULL AND stat_l2 IS NOT NULL AND asp IS NOT NULL GROUP BY ALL"
)
_SERIES = ("dataset", "franchise", "country", "catalog_number")
NAIVE_BENCHMARK_SQL = (
    f"WITH {CONFORMED_ONLY}, s AS (SELECT {', '.join(_SERIES)}, month, sum(actual) AS actual, sum(df_l2) AS df, sum(stat_l2) AS stat "
    f"FROM conformed WHERE month < {_q.month(0)} AND actual IS NOT NULL AND df_l2 IS NOT NULL AND stat_l2 IS NOT NULL GROUP BY ALL), "
    "e AS (SELECT a.dataset, a.franchise, a.month, count(*) AS series, sum(a.actual) AS actual, sum(abs(a.actual - b.actual)) AS naive_abs_err, "
    "sum(abs(a.actual - a.stat)) AS stat_abs_err, sum(abs(a.actual - a.df)) AS df_abs_err FROM s a JOIN s b ON a.month = b.month + INTERVAL 1 YEAR AND "
    + " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _SERIES)
    + " GROUP BY ALL) SELECT *, CASE least(naive_abs_err, stat_abs_err, df_abs_err) WHEN naive_abs_err THEN 'naive' "
    "WHEN stat_abs_err THEN 'stat' ELSE 'df' END AS best FROM e"
)

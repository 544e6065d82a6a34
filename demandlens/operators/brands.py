"""Brand-level results: yearly growth, monthly accuracy, scorecard and error contribution.

Brands are hierarchy level 5 or 6 per portfolio (see the rollup).  Every
window here runs on brand-level aggregates, a few hundred rows per portfolio.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.expr import accuracy, is_finite, minus, month_between, month_is, ratio
from demandlens.functions import sqltext as _q
from demandlens.operators.common import PID, ranked
from demandlens.operators.metrics import PANEL_CTES
from demandlens.operators.rollup import DEFAULT_AS_OF

ACTIVE_MEASURES = ("actual", "df_l2", "stat_l2", "df_fcst", "stat_fcst", "df_abs_err", "stat_abs_err")


def brand_growth(rollup: DataFrame) -> DataFrame:
    """Yearly volume per brand, year-over-year growth, its change, and share of all volume.

    The previous year is the latest earlier year present; partial years count whole.
    """
    yearly = rollup.groupBy(PID, "brand", F.year("month").alias("year")).agg(F.sum("blended").alias("volume"))
    by_year = Window.partitionBy(PID, "brand").orderBy("year")
    prev = F.lag("volume").over(by_year)
    out = yearly.withColumn("yoy", ratio(F.col("volume") - prev, prev))
    out = out.withColumn("yoy_delta", minus(F.col("yoy"), F.lag("yoy").over(by_year)))
    out = out.withColumn("volume_share", ratio("volume", F.sum("volume").over(Window.partitionBy(PID))))
    return out.select(PID, "brand", F.col("year").cast("int").alias("year"), "volume", "yoy", "yoy_delta", "volume_share")


def brand_accuracy(errors: DataFrame) -> DataFrame:
    """Active capped item errors summed to brand and month, with unfloored accuracies.

    A row is active when any of the seven measures is non-zero and all are finite.
    """
    any_nonzero = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) != 0, F.lit(False)) for c in ACTIVE_MEASURES])
    all_finite = reduce(lambda a, b: a & b, [is_finite(c) for c in ACTIVE_MEASURES])
    sums = errors.filter(any_nonzero & all_finite).groupBy(PID, "brand", "month").agg(
        *[F.sum(c).alias(c) for c in ACTIVE_MEASURES]
    )
    return sums.withColumn("df_acc", accuracy("df_abs_err", "actual", floored=False)).withColumn(
        "stat_acc", accuracy("stat_abs_err", "actual", floored=False)
    )


def scorecard_order():
    """Error share descending, NULL last, ties by brand."""
    return [F.col("df_err_share").desc_nulls_last(), F.col("brand").asc_nulls_last()]


def brand_scorecard(brand_acc: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Brands in the last closed month ranked by share of forecast error."""
    whole = Window.partitionBy(PID)
    m1 = brand_acc.filter(month_is("month", as_of, -1))
    out = (
        m1.withColumn("orders_share", ratio("actual", F.sum("actual").over(whole)))
        .withColumn("df_err_share", ratio("df_abs_err", F.sum("df_abs_err").over(whole)))
        .withColumn("fva", minus("df_acc", "stat_acc"))
        .withColumn("bias", ratio(F.col("actual") - F.col("df_l2"), "actual"))
    )
    out = ranked(out, [PID], scorecard_order())
    return out.select(PID, "brand", "actual", "df_abs_err", "orders_share", "df_err_share", "fva", "bias", "rank")


def brand_contribution(brand_acc: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Each brand's share of error against its share of orders over the last ``months`` closed months."""
    whole = Window.partitionBy(PID)
    sums = (
        brand_acc.filter(month_between("month", as_of, -months, -1))
        .groupBy(PID, "brand")
        .agg(F.sum("actual").alias("actual_3m"), F.sum("df_abs_err").alias("df_abs_err_3m"))
    )
    return (
        sums.withColumn("orders_share", ratio("actual_3m", F.sum("actual_3m").over(whole)))
        .withColumn("df_err_share", ratio("df_abs_err_3m", F.sum("df_abs_err_3m").over(whole)))
        .withColumn("err_ratio", ratio("df_err_share", "orders_share"))
    )


# Reference SQL (DuckDB) for the tests.
_GROWTH_CTE = (
    "yearly AS (SELECT portfolio_id, brand, CAST(year(month) AS INTEGER) AS year, sum(blended) AS volume "
    "FROM rollup GROUP BY ALL), "
    "g1 AS (SELECT *, lag(volume) OVER (PARTITION BY portfolio_id, brand ORDER BY year) AS prev FROM yearly), "
    f"g2 AS (SELECT *, {_q.ratio('volume - prev', 'prev')} AS yoy FROM g1), "
    "g3 AS (SELECT *, yoy - lag(yoy) OVER (PARTITION BY portfolio_id, brand ORDER BY year) AS d FROM g2), "
    "growth AS (SELECT portfolio_id, brand, year, volume, yoy, CASE WHEN isnan(d) THEN NULL ELSE d END AS yoy_delta, "
    + _q.ratio("volume", "sum(volume) OVER (PARTITION BY portfolio_id)") + " AS volume_share FROM g3)"
)
_ACTIVE_SQL = (
    "(" + " OR ".join(f"coalesce({c} <> 0, false)" for c in ACTIVE_MEASURES) + ") AND "
    + " AND ".join(_q.finite(c) for c in ACTIVE_MEASURES)
)
_BACC_CTE = (
    "bacc0 AS (SELECT portfolio_id, brand, month, "
    + ", ".join(f"sum({c}) AS {c}" for c in ACTIVE_MEASURES)
    + f" FROM errors WHERE {_ACTIVE_SQL} GROUP BY ALL), "
    f"bacc AS (SELECT *, {_q.acc('df_abs_err', 'actual', False)} AS df_acc, "
    f"{_q.acc('stat_abs_err', 'actual', False)} AS stat_acc FROM bacc0)"
)
_SCORE_CTE = (
    "score0 AS (SELECT portfolio_id, brand, actual, df_abs_err, "
    + _q.ratio("actual", "sum(actual) OVER (PARTITION BY portfolio_id)") + " AS orders_share, "
    + _q.ratio("df_abs_err", "sum(df_abs_err) OVER (PARTITION BY portfolio_id)") + " AS df_err_share, "
    + _q.minus("df_acc", "stat_acc") + " AS fva, " + _q.ratio("actual - df_l2", "actual") + " AS bias FROM bacc WHERE month = "
    + _q.month(-1) + "), "
    "score AS (SELECT *, CAST(row_number() OVER (PARTITION BY portfolio_id ORDER BY df_err_share DESC NULLS LAST, "
    "brand ASC NULLS LAST) AS INTEGER) AS rank FROM score0)"
)
_CONTRIB_CTE = (
    "contrib0 AS (SELECT portfolio_id, brand, sum(actual) AS actual_3m, sum(df_abs_err) AS df_abs_err_3m FROM bacc "
    "WHERE " + _q.between("month", -3, -1) + " GROUP BY ALL), "
    "contrib1 AS (SELECT *, " + _q.ratio("actual_3m", "sum(actual_3m) OVER (PARTITION BY portfolio_id)")
    + " AS orders_share, " + _q.ratio("df_abs_err_3m", "sum(df_abs_err_3m) OVER (PARTITION BY portfolio_id)")
    + " AS df_err_share FROM contrib0), "
    "contrib AS (SELECT *, " + _q.ratio("df_err_share", "orders_share") + " AS err_ratio FROM contrib1)"
)
BRAND_CTES = ", ".join([PANEL_CTES, _GROWTH_CTE, _BACC_CTE, _SCORE_CTE, _CONTRIB_CTE])

BRAND_GROWTH_SQL = f"WITH {BRAND_CTES} SELECT * FROM growth"
BRAND_ACCURACY_SQL = f"WITH {BRAND_CTES} SELECT * FROM bacc"
BRAND_SCORECARD_SQL = f"WITH {BRAND_CTES} SELECT * FROM score"
BRAND_CONTRIBUTION_SQL = f"WITH {BRAND_CTES} SELECT * FROM contrib"

"""The report's attention lists: items and brands that need a planner's look.

Each list is a filter and a per-portfolio top-k over item- or brand-level
rows.  Step order and strict versus inclusive comparisons are part of each
list's meaning: the bias lists first take the 80 items with the largest error
share and only then filter, so an item ranked 81st is never listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.expr import add_months, is_finite, month_is, report_month
from demandlens.functions import sqltext as _q
from demandlens.operators.brands import BRAND_CTES, scorecard_order
from demandlens.operators.common import PID, ranked, top_k
from demandlens.operators.rollup import DEFAULT_AS_OF

def item_share_order():
    """Error share descending, NULL last, ties by item."""
    return [F.col("df_err_share").desc_nulls_last(), F.col("report_key").asc_nulls_last()]


def _last_month(panel: DataFrame, as_of) -> DataFrame:
    return panel.filter(month_is("month", as_of, -1))


def negative_fva_items(panel: DataFrame, as_of=DEFAULT_AS_OF, below: float = -0.005, k: int = 10) -> DataFrame:
    """Items where the final forecast was less accurate than the statistical one over three months,
    the ``k`` with the largest error share."""
    rows = _last_month(panel, as_of).filter(F.col("fva_3m") < below)
    return top_k(rows, [PID], item_share_order(), k).select(
        PID, "rank", "report_key", "brand", "level7", "df_acc_3m", "stat_acc_3m", "fva_3m", "df_err_share"
    )


def _bias_items(panel: DataFrame, as_of, keep, pool: int, k: int) -> DataFrame:
    pooled = top_k(_last_month(panel, as_of), [PID], item_share_order(), pool, name="_pool_rank")
    chosen = pooled.filter(keep)
    out = top_k(chosen, [PID], [F.col("_pool_rank")], k)
    return out.select(PID, "rank", "report_key", "brand", "level7", "df_bias_3m", "df_err_share")


def negative_bias_items(panel: DataFrame, as_of=DEFAULT_AS_OF, below: float = -0.05, pool: int = 80, k: int = 10) -> DataFrame:
    """Over-forecast items among the ``pool`` largest error shares (bias below ``below``)."""
    return _bias_items(panel, as_of, F.col("df_bias_3m") < below, pool, k)


def positive_bias_items(panel: DataFrame, as_of=DEFAULT_AS_OF, above: float = 0.05, pool: int = 80, k: int = 10) -> DataFrame:
    """Under-forecast items among the ``pool`` largest error shares (bias above ``above``)."""
    return _bias_items(panel, as_of, F.col("df_bias_3m") > above, pool, k)


def error_increase_items(
    panel: DataFrame, as_of=DEFAULT_AS_OF, min_volume: float = 50.0, k: int = 10, max_rows: int = 10, cut_to: int = 3
) -> DataFrame:
    """Items whose final-forecast error rose most in the last closed month, with the last two errors.

    When a portfolio has no rising item, all its items with a row in the last
    two months are listed; a list longer than ``max_rows`` keeps ranks 1..``cut_to``.
    The fallback is decided per portfolio by an aggregate, not on the driver.
    """
    m1 = _last_month(panel, as_of)
    candidates = top_k(
        m1.filter((F.col("blended") > min_volume) & (F.col("df_err_inc") > 0)),
        [PID],
        [F.col("df_err_inc").desc_nulls_last(), F.col("report_key").asc_nulls_last()],
        k,
        name="_cand_rank",
    ).select(PID, "report_key", F.lit(True).alias("_candidate"))
    two = panel.filter(month_is("month", as_of, -2) | month_is("month", as_of, -1))
    c = candidates.alias("c")
    t = two.alias("t")
    marked = t.join(
        c, (F.col(f"t.{PID}") == F.col(f"c.{PID}")) & F.col("t.report_key").eqNullSafe(F.col("c.report_key")), "left"
    ).select("t.*", F.coalesce(F.col("c._candidate"), F.lit(False)).alias("_candidate"))
    has_any = F.max(F.col("_candidate").cast("int")).over(Window.partitionBy(PID)) == 1
    listed = marked.withColumn("_has_any", has_any).filter(F.col("_candidate") | ~F.col("_has_any"))
    m2, m1d = month_is("month", as_of, -2), month_is("month", as_of, -1)
    per_item = listed.groupBy(PID, "report_key", "brand", "level7").agg(
        F.sum(F.when(m2, F.col("df_abs_err"))).alias("err_prev"),
        F.sum(F.when(m1d, F.col("df_abs_err"))).alias("err_last"),
    )
    out = ranked(
        per_item,
        [PID],
        [F.col("err_last").desc_nulls_last(), F.col("report_key").asc_nulls_last(),
         F.col("brand").asc_nulls_last(), F.col("level7").asc_nulls_last()],
    )
    out = out.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(PID)))
    out = out.filter((F.col("_n") <= max_rows) | (F.col("rank") <= cut_to))
    return out.select(PID, "rank", "report_key", "brand", "level7", "err_prev", "err_last")


def error_contributors(panel: DataFrame, as_of=DEFAULT_AS_OF, above: float = 1.0, k: int = 20) -> DataFrame:
    """Items whose share of error most exceeds their share of orders over three months."""
    rows = _last_month(panel, as_of).filter((F.col("err_ratio") > above) & F.col("df_err_inc").isNotNull())
    return top_k(rows, [PID], item_share_order(), k).select(
        PID, "rank", "report_key", "brand", "level7", "df_acc", "df_bias_3m", "fva_3m", "orders_share", "df_err_share"
    )


FIDELITY_MONTHS = tuple(range(7))


def fidelity_items(fidelity: DataFrame, as_of=DEFAULT_AS_OF, k: int = 10, min_total: float = 70) -> DataFrame:
    """The ``k`` least stable items with their monthly snapshot changes, rows above ``min_total``."""
    m0 = report_month(as_of)
    totals = fidelity.groupBy(PID, "report_key").agg(F.sum("fidelity").alias("_total"))
    chosen = top_k(totals, [PID], [F.col("_total").desc_nulls_last(), F.col("report_key").asc_nulls_last()], k,
                   name="_item_rank").select(PID, "report_key")
    f, c = fidelity.alias("f"), chosen.alias("c")
    rows = f.join(c, (F.col(f"f.{PID}") == F.col(f"c.{PID}")) & F.col("f.report_key").eqNullSafe(F.col("c.report_key")),
                  "left_semi")
    cells = [
        F.sum(F.when(F.col("month") == F.lit(add_months(m0, i)), F.col("fidelity"))).alias(f"m{i}")
        for i in FIDELITY_MONTHS
    ]
    wide = rows.groupBy(PID, "report_key", "level7").agg(*cells)
    total = F.lit(0)
    for i in FIDELITY_MONTHS:
        total = total + F.coalesce(F.col(f"m{i}"), F.lit(0))
    wide = wide.withColumn("_sum", total).filter(F.col("_sum") > min_total)
    out = ranked(wide, [PID], [F.col("_sum").desc(), F.col("report_key").asc_nulls_last(), F.col("level7").asc_nulls_last()])
    return out.select(PID, "rank", "report_key", "level7", *[f"m{i}" for i in FIDELITY_MONTHS])


def _growth_years(growth: DataFrame, chosen: DataFrame, lo, hi) -> DataFrame:
    g, c = growth.alias("g"), chosen.alias("c")
    joined = g.join(c, (F.col(f"g.{PID}") == F.col(f"c.{PID}")) & F.col("g.brand").eqNullSafe(F.col("c.brand")), "inner")
    out = joined.filter((F.col("g.year") >= lo) & (F.col("g.year") <= hi))
    return out.select(
        F.col(f"g.{PID}").alias(PID), F.col("c.brand_rank").alias("brand_rank"), F.col("g.brand").alias("brand"),
        F.col("g.year").alias("year"), F.col("g.volume").alias("volume"), F.col("g.yoy").alias("yoy"),
    )


def growth_shifts(growth: DataFrame, depth: DataFrame, as_of=DEFAULT_AS_OF, min_volume: float = 300, k: int = 10) -> DataFrame:
    """The ``k`` brands whose growth rate changes most next year, with recent years' volume and growth."""
    y = report_month(as_of).year
    candidates = growth.filter(
        (F.col("year") == y + 1) & (F.col("volume") > min_volume) & is_finite("yoy") & is_finite("yoy_delta")
    )
    chosen = top_k(candidates, [PID], [F.abs("yoy_delta").desc(), F.col("brand").asc_nulls_last()], k,
                   name="brand_rank").join(depth.select(PID, "depth"), PID)
    g, c = growth.alias("g"), chosen.select(PID, "brand", "brand_rank", "depth").alias("c")
    joined = g.join(c, (F.col(f"g.{PID}") == F.col(f"c.{PID}")) & F.col("g.brand").eqNullSafe(F.col("c.brand")), "inner")
    out = joined.filter((F.col("g.year") >= F.lit(y + 1) - F.col("c.depth")) & (F.col("g.year") <= y + 1))
    return out.select(
        F.col(f"g.{PID}").alias(PID), F.col("c.brand_rank").alias("brand_rank"), F.col("g.brand").alias("brand"),
        F.col("g.year").alias("year"), F.col("g.volume").alias("volume"), F.col("g.yoy").alias("yoy"),
    )


def growth_brands(growth: DataFrame, as_of=DEFAULT_AS_OF, min_shift: float = 0.09, k: int = 5) -> DataFrame:
    """Chart data: the ``k`` largest brands whose growth shifts by more than ``min_shift`` next year."""
    y = report_month(as_of).year
    candidates = growth.filter((F.col("year") == y + 1) & is_finite("yoy_delta") & (F.abs("yoy_delta") > min_shift))
    chosen = top_k(candidates, [PID], [F.col("volume_share").desc_nulls_last(), F.col("brand").asc_nulls_last()], k,
                   name="brand_rank").select(PID, "brand", "brand_rank")
    return _growth_years(growth, chosen, y - 1, y + 1)


def _scorecard_list(scorecard: DataFrame, keep, measure: str, k: int) -> DataFrame:
    out = top_k(scorecard.filter(keep), [PID], scorecard_order(), k)
    return out.select(PID, "rank", "brand", measure, "df_err_share")


def negative_fva_brands(scorecard: DataFrame, below: float = -0.009, k: int = 5) -> DataFrame:
    """Chart data: brands whose final forecast was over 0.9 points less accurate than the statistical one."""
    return _scorecard_list(scorecard, F.col("fva") < below, "fva", k)


def negative_bias_brands(scorecard: DataFrame, at_most: float = -0.1, k: int = 5) -> DataFrame:
    """Chart data: brands over-forecast by at least ten percent last month."""
    return _scorecard_list(scorecard, F.col("bias") <= at_most, "bias", k)


def positive_bias_brands(scorecard: DataFrame, at_least: float = 0.1, k: int = 5) -> DataFrame:
    """Chart data: brands under-forecast by at least ten percent last month."""
    return _scorecard_list(scorecard, F.col("bias") >= at_least, "bias", k)


def error_heavy_brands(contribution: DataFrame, k: int = 5, ascending: bool = True) -> DataFrame:
    """Chart data: brands carrying more error than orders; the ``k`` with the smallest error share
    (``ascending=True``), both shares in long form."""
    share = F.col("df_err_share").asc_nulls_last() if ascending else F.col("df_err_share").desc_nulls_last()
    chosen = top_k(contribution.filter(F.col("err_ratio") > 1), [PID], [share, F.col("brand").asc_nulls_last()], k)
    return chosen.select(PID, "rank", "brand", "df_err_share", "orders_share").unpivot(
        [PID, "rank", "brand"], ["df_err_share", "orders_share"], "measure", "value"
    )


# Reference SQL (DuckDB) for the tests.
_M1 = _q.month(-1)
_Y = report_month(DEFAULT_AS_OF).year
_SHARE_ORDER_SQL = "ORDER BY df_err_share DESC NULLS LAST, report_key ASC NULLS LAST"


def _rank_sql(order: str) -> str:
    return f"CAST(row_number() OVER (PARTITION BY portfolio_id {order}) AS INTEGER)"


NEGATIVE_FVA_ITEMS_SQL = (
    f"WITH {BRAND_CTES} SELECT * FROM (SELECT portfolio_id, {_rank_sql(_SHARE_ORDER_SQL)} AS rank, report_key, "
    f"brand, level7, df_acc_3m, stat_acc_3m, fva_3m, df_err_share FROM panel WHERE month = {_M1} "
    "AND fva_3m < -0.005) WHERE rank <= 10"
)


def _bias_items_sql(cond: str) -> str:
    return (
        f"WITH {BRAND_CTES}, pool AS (SELECT *, row_number() OVER (PARTITION BY portfolio_id {_SHARE_ORDER_SQL}) AS pr "
        f"FROM panel WHERE month = {_M1}) SELECT * FROM (SELECT portfolio_id, {_rank_sql('ORDER BY pr')} AS rank, "
        f"report_key, brand, level7, df_bias_3m, df_err_share FROM pool WHERE pr <= 80 AND {cond}) WHERE rank <= 10"
    )


NEGATIVE_BIAS_ITEMS_SQL = _bias_items_sql("df_bias_3m < -0.05")
POSITIVE_BIAS_ITEMS_SQL = _bias_items_sql("df_bias_3m > 0.05")

ERROR_INCREASE_ITEMS_SQL = (
    f"WITH {BRAND_CTES}, "
    "cand AS (SELECT portfolio_id, report_key FROM (SELECT *, row_number() OVER (PARTITION BY portfolio_id "
    f"ORDER BY df_err_inc DESC NULLS LAST, report_key ASC NULLS LAST) AS r FROM panel WHERE month = {_M1} "
    "AND blended > 50 AND df_err_inc > 0) WHERE r <= 10), "
    f"two AS (SELECT * FROM panel WHERE month IN ({_q.month(-2)}, {_M1})), "
    "listed AS (SELECT t.* FROM two t WHERE EXISTS (SELECT 1 FROM cand c WHERE c.portfolio_id = t.portfolio_id "
    "AND c.report_key IS NOT DISTINCT FROM t.report_key) OR NOT EXISTS (SELECT 1 FROM cand c "
    "WHERE c.portfolio_id = t.portfolio_id)), "
    f"per AS (SELECT portfolio_id, report_key, brand, level7, sum(CASE WHEN month = {_q.month(-2)} THEN df_abs_err END) "
    f"AS err_prev, sum(CASE WHEN month = {_M1} THEN df_abs_err END) AS err_last FROM listed GROUP BY ALL), "
    "rk AS (SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY err_last DESC NULLS LAST, "
    "report_key ASC NULLS LAST, brand ASC NULLS LAST, level7 ASC NULLS LAST) AS rank, "
    "count(*) OVER (PARTITION BY portfolio_id) AS n FROM per) "
    "SELECT portfolio_id, CAST(rank AS INTEGER) AS rank, report_key, brand, level7, err_prev, err_last FROM rk "
    "WHERE n <= 10 OR rank <= 3"
)

ERROR_CONTRIBUTORS_SQL = (
    f"WITH {BRAND_CTES} SELECT * FROM (SELECT portfolio_id, {_rank_sql(_SHARE_ORDER_SQL)} AS rank, report_key, "
    "brand, level7, df_acc, df_bias_3m, fva_3m, orders_share, df_err_share FROM panel "
    f"WHERE month = {_M1} AND err_ratio > 1 AND df_err_inc IS NOT NULL) WHERE rank <= 20"
)

_FID_CELLS = ", ".join(
    f"CAST(sum(CASE WHEN month = {_q.month(i)} THEN fidelity END) AS BIGINT) AS m{i}" for i in FIDELITY_MONTHS
)
FIDELITY_ITEMS_SQL = (
    f"WITH {BRAND_CTES}, fid AS (SELECT portfolio_id, report_key, level7, month, "
    f"CAST(trunc(abs(df_l1 - df_l0)) AS BIGINT) AS fidelity FROM rollup WHERE {_q.between('month', 0, 6)}), "
    "chosen AS (SELECT portfolio_id, report_key FROM (SELECT portfolio_id, report_key, row_number() OVER "
    "(PARTITION BY portfolio_id ORDER BY sum(fidelity) DESC NULLS LAST, report_key ASC NULLS LAST) AS r "
    "FROM fid GROUP BY portfolio_id, report_key) WHERE r <= 10), "
    f"wide AS (SELECT portfolio_id, report_key, level7, {_FID_CELLS} FROM fid f WHERE EXISTS (SELECT 1 FROM chosen c "
    "WHERE c.portfolio_id = f.portfolio_id AND c.report_key IS NOT DISTINCT FROM f.report_key) GROUP BY ALL), "
    "summed AS (SELECT *, " + " + ".join(f"coalesce(m{i}, 0)" for i in FIDELITY_MONTHS) + " AS s FROM wide) "
    "SELECT portfolio_id, " + _rank_sql("ORDER BY s DESC, report_key ASC NULLS LAST, level7 ASC NULLS LAST")
    + " AS rank, report_key, level7, " + ", ".join(f"m{i}" for i in FIDELITY_MONTHS) + " FROM summed WHERE s > 70"
)

_DEPTH_CTE = (
    f"depth AS (SELECT portfolio_id, CASE WHEN min(month) = DATE '{_Y - 3}-01-01' THEN 3 ELSE 2 END AS depth "
    "FROM rollup GROUP BY portfolio_id)"
)
GROWTH_SHIFTS_SQL = (
    f"WITH {BRAND_CTES}, {_DEPTH_CTE}, cand AS (SELECT portfolio_id, brand, "
    + _rank_sql("ORDER BY abs(yoy_delta) DESC, brand ASC NULLS LAST")
    + f" AS brand_rank FROM growth WHERE year = {_Y + 1} AND volume > 300 AND {_q.finite('yoy')} AND "
    f"{_q.finite('yoy_delta')}) SELECT g.portfolio_id, c.brand_rank, g.brand, g.year, g.volume, g.yoy FROM growth g "
    "JOIN cand c ON c.portfolio_id = g.portfolio_id AND c.brand IS NOT DISTINCT FROM g.brand "
    f"JOIN depth d ON d.portfolio_id = g.portfolio_id WHERE c.brand_rank <= 10 AND g.year >= {_Y + 1} - d.depth "
    f"AND g.year <= {_Y + 1}"
)
GROWTH_BRANDS_SQL = (
    f"WITH {BRAND_CTES}, cand AS (SELECT portfolio_id, brand, "
    + _rank_sql("ORDER BY volume_share DESC NULLS LAST, brand ASC NULLS LAST")
    + f" AS brand_rank FROM growth WHERE year = {_Y + 1} AND {_q.finite('yoy_delta')} AND abs(yoy_delta) > 0.09) "
    "SELECT g.portfolio_id, c.brand_rank, g.brand, g.year, g.volume, g.yoy FROM growth g JOIN cand c "
    "ON c.portfolio_id = g.portfolio_id AND c.brand IS NOT DISTINCT FROM g.brand "
    f"WHERE c.brand_rank <= 5 AND g.year BETWEEN {_Y - 1} AND {_Y + 1}"
)


def _brand_list_sql(measure: str, cond: str) -> str:
    return (
        f"WITH {BRAND_CTES} SELECT * FROM (SELECT portfolio_id, "
        + _rank_sql("ORDER BY df_err_share DESC NULLS LAST, brand ASC NULLS LAST")
        + f" AS rank, brand, {measure}, df_err_share FROM score WHERE {cond}) WHERE rank <= 5"
    )


NEGATIVE_FVA_BRANDS_SQL = _brand_list_sql("fva", "fva < -0.009")
NEGATIVE_BIAS_BRANDS_SQL = _brand_list_sql("bias", "bias <= -0.1")
POSITIVE_BIAS_BRANDS_SQL = _brand_list_sql("bias", "bias >= 0.1")
ERROR_HEAVY_BRANDS_SQL = (
    f"WITH {BRAND_CTES}, ch AS (SELECT * FROM (SELECT *, "
    + _rank_sql("ORDER BY df_err_share ASC NULLS LAST, brand ASC NULLS LAST")
    + " AS rank FROM contrib WHERE err_ratio > 1) WHERE rank <= 5) "
    "SELECT portfolio_id, rank, brand, 'df_err_share' AS measure, df_err_share AS value FROM ch UNION ALL "
    "SELECT portfolio_id, rank, brand, 'orders_share' AS measure, orders_share AS value FROM ch"
)

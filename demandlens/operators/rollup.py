"""Item rollup: scoped demand summed across locations, and the top-item cap.

The rollup is the one large shuffle of a portfolio run.  :func:`scoped_item_sums`
sums demand to ``(portfolio, franchise, item, level 7, level 5, level 6, month)``.  The brand-level choice and the final rollup both read that
much smaller result; write it once, and demand is scanned and shuffled once.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Optional, Sequence, Tuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.expr import add_months, month_between, null_if_blank, report_month
from demandlens.operators.common import PID, semi_join, top_k
from demandlens.functions import sqltext as _q
from demandlens.operators.scope import (
    SCOPE_CTES, choose_brand_level, column_named, columns_in_use, override_hit, scope_index,
)
from demandlens.sources.schemas import QUANTITY_MEASURES
from demandlens.sources.workspace import staged

ROLLUP_KEYS = (PID, "franchise", "report_key", "level7", "brand", "month")
DEFAULT_AS_OF = "2024-07-01"


def blended(month: str, as_of) -> "F.Column":
    """Actual orders up to the last closed month, the final forecast from the report month on."""
    m0 = report_month(as_of)
    return F.when(F.col(month) < F.lit(m0), F.col("actual")).otherwise(F.col("df_fcst"))


def item_rollup(
    scoped: DataFrame,
    as_of=DEFAULT_AS_OF,
    override_pairs: Sequence[Tuple[str, str]] = (),
    min_brand_members: int = 10,
) -> DataFrame:
    """Scoped rows summed to ``(portfolio, franchise, item, level 7, brand, month)``.

    Locations are summed before any error is taken, so opposite errors of two
    countries cancel.  A measure that is NULL on every row of a group sums to 0.
    ``brand`` is level 5 or level 6 as :func:`choose_brand_level` decides.
    """
    return with_blended(rollup_sums(item_sums(scoped, override_pairs), min_brand_members), as_of)


def with_blended(sums: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Adds ``blended`` for report month ``as_of`` to :func:`rollup_sums` rows."""
    return sums.withColumn("blended", blended("month", as_of))


def item_sums(scoped: DataFrame, override_pairs: Sequence[Tuple[str, str]] = ()) -> DataFrame:
    """Scoped rows summed across locations, with both candidate brand levels and the override flag."""
    return scoped.groupBy(PID, "franchise", "report_key", "level7", "level5", "level6", "month").agg(
        *[F.sum(m).alias(m) for m in QUANTITY_MEASURES], F.bool_or(override_hit(override_pairs)).alias("_override")
    )


def scoped_item_sums(demand: DataFrame, portfolios: DataFrame, override_pairs: Sequence[Tuple[str, str]] = ()) -> DataFrame:
    """:func:`item_sums` of all portfolios' scoped rows, summed before portfolios multiply them.

    Demand is joined to the scope index, one match per row, and summed per set of
    portfolios, item and month, across all locations that the same portfolios
    cover.  Only those sums are then copied to each portfolio and summed again.
    """
    used = columns_in_use(portfolios)
    index = staged(scope_index(demand, portfolios, used), "scope-index")
    cell = [c for c in index.columns if c not in ("portfolios", "scope_id")]
    rows = demand.withColumn("_override", override_hit(override_pairs))
    rows = rows.join(index.drop("portfolios").withColumnsRenamed({c: f"_i_{c}" for c in cell}),
                     reduce(and_, [F.col(c).eqNullSafe(F.col(f"_i_{c}")) for c in cell]))
    levels = ["franchise", "level5", "level6", "level7"]
    keys = list(dict.fromkeys(["scope_id", *levels, *used["report"], "month"]))
    sums = rows.groupBy(*keys).agg(
        *[F.sum(m).alias(m) for m in QUANTITY_MEASURES],
        *[F.sum(F.col(m) * F.col("uom")).alias(f"_converted_{m}") for m in QUANTITY_MEASURES],
        F.bool_or("_override").alias("_override"),
    )
    covering = index.select("scope_id", "portfolios").distinct().select("scope_id", F.explode("portfolios").alias("_p"))
    each = sums.join(covering, "scope_id").select("*", "_p.*")
    key = column_named(F.coalesce(null_if_blank("report_level"), F.lit("catalog_number")), used["report"])
    each = each.select(
        PID, key.alias("report_key"), *levels, "month", "_override",
        *[F.when(F.col("convert_uom") == 1, F.col(f"_converted_{m}")).otherwise(F.col(m)).alias(m) for m in QUANTITY_MEASURES],
    )
    return each.groupBy(PID, "franchise", "report_key", "level7", "level5", "level6", "month").agg(
        *[F.sum(m).alias(m) for m in QUANTITY_MEASURES], F.bool_or("_override").alias("_override")
    )


def rollup_sums(sums: DataFrame, min_brand_members: int = 10, levels: Optional[DataFrame] = None) -> DataFrame:
    """The rollup of :func:`item_sums` rows without ``blended``; it does not depend on the report month.

    ``levels`` gives each portfolio's brand level where ``sums`` are only some of its months.
    """
    choice = levels if levels is not None else choose_brand_level(sums, min_brand_members)
    with_brand = sums.join(choice.select(PID, "brand_level"), PID).withColumn(
        "brand", F.when(F.col("brand_level") == "level6", F.col("level6")).otherwise(F.col("level5"))
    )
    return with_brand.groupBy(*ROLLUP_KEYS).agg(
        *[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in QUANTITY_MEASURES]
    )


def top_items(rollup: DataFrame, as_of=DEFAULT_AS_OF, n: int = 900) -> DataFrame:
    """Per portfolio, the ``n`` items with the most blended volume in ``M-12 .. M+12``.

    Ties go to the smaller ``report_key``; a NULL key is one item and sorts last.
    """
    totals = (
        rollup.filter(month_between("month", as_of, -12, 12))
        .groupBy(PID, "report_key")
        .agg(F.sum("blended").alias("blended_total"))
    )
    return top_k(
        totals, [PID], [F.col("blended_total").desc_nulls_last(), F.col("report_key").asc_nulls_last()], n
    ).select(PID, "report_key", "blended_total", "rank")


def capped_rollup(rollup: DataFrame, top: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rollup rows of the top items in the 25 months around the report month."""
    window = rollup.filter(month_between("month", as_of, -12, 12))
    return semi_join(window, top, [PID, "report_key"])


def history_depth(rollup: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """3 past years when the data starts exactly on 1 January of ``Y-3``, else 2."""
    y = report_month(as_of).year
    start = F.make_date(F.lit(y - 3), F.lit(1), F.lit(1))
    return (
        rollup.groupBy(PID)
        .agg(F.min("month").alias("first_month"))
        .withColumn("depth", F.when(F.col("first_month") == start, F.lit(3)).otherwise(F.lit(2)))
    )


PIVOT_OFFSETS = tuple(range(-12, 13))


def pivot_column_name(k: int) -> str:
    if k < 0:
        return f"m_minus_{-k}"
    if k == 0:
        return "m_0"
    return f"m_plus_{k}"


def item_month_pivot(rollup: DataFrame, top: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each top item's blended volume over the 25 report months as one wide row.

    Columns are named by offset from the report month, so the schema does not
    change with ``as_of``.  A month without a rollup row is NULL.
    """
    m0 = report_month(as_of)
    capped = capped_rollup(rollup, top, as_of)
    cells = [
        F.sum(F.when(F.col("month") == F.lit(add_months(m0, k)), F.col("blended"))).alias(pivot_column_name(k))
        for k in PIVOT_OFFSETS
    ]
    names = [pivot_column_name(k) for k in PIVOT_OFFSETS]
    total = F.lit(0.0)
    for c in names:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    # Every top item has rollup rows in the window, so grouping the capped
    # rollup yields exactly one row per top item.
    return capped.groupBy(PID, "report_key").agg(*cells).withColumn("total", total)


# Reference SQL (DuckDB) for the tests.
_SUMS = ", ".join(f"coalesce(sum({m}), 0.0) AS {m}" for m in QUANTITY_MEASURES)
_ROLLUP_CTE = (
    "rollup0 AS (SELECT s.portfolio_id, franchise, report_key, level7, "
    "CASE WHEN ch.brand_level = 'level6' THEN level6 ELSE level5 END AS brand, month, " + _SUMS +
    " FROM scoped s JOIN choice ch ON s.portfolio_id = ch.portfolio_id GROUP BY ALL), "
    f"rollup AS (SELECT *, CASE WHEN month < {_q.month(0)} THEN actual ELSE df_fcst END AS blended FROM rollup0)"
)
_TOP_CTE = (
    "top AS (SELECT * FROM (SELECT portfolio_id, report_key, sum(blended) AS blended_total, "
    "CAST(row_number() OVER (PARTITION BY portfolio_id ORDER BY sum(blended) DESC NULLS LAST, "
    "report_key ASC NULLS LAST) AS INTEGER) AS rank FROM rollup WHERE " + _q.between("month", -12, 12) +
    " GROUP BY portfolio_id, report_key) WHERE rank <= 900)"
)
_CAPPED_CTE = (
    "capped AS (SELECT r.* FROM rollup r WHERE " + _q.between("r.month", -12, 12) +
    " AND EXISTS (SELECT 1 FROM top t WHERE t.portfolio_id = r.portfolio_id "
    "AND t.report_key IS NOT DISTINCT FROM r.report_key))"
)
ROLLUP_CTES = ", ".join([SCOPE_CTES, _ROLLUP_CTE, _TOP_CTE, _CAPPED_CTE])

ITEM_ROLLUP_SQL = f"WITH {ROLLUP_CTES} SELECT * FROM rollup"
TOP_ITEMS_SQL = f"WITH {ROLLUP_CTES} SELECT * FROM top"
HISTORY_DEPTH_SQL = (
    f"WITH {ROLLUP_CTES} SELECT portfolio_id, min(month) AS first_month, "
    f"CAST(CASE WHEN min(month) = DATE '{report_month(DEFAULT_AS_OF).year - 3}-01-01' THEN 3 ELSE 2 END AS INTEGER) "
    "AS depth FROM rollup GROUP BY portfolio_id"
)
_PIVOT_CELLS = ", ".join(
    f"sum(CASE WHEN month = {_q.month(k)} THEN blended END) AS {pivot_column_name(k)}" for k in PIVOT_OFFSETS
)
ITEM_MONTH_PIVOT_SQL = (
    f"WITH {ROLLUP_CTES}, wide AS (SELECT portfolio_id, report_key, {_PIVOT_CELLS} FROM capped GROUP BY ALL) "
    "SELECT *, " + " + ".join(f"coalesce({pivot_column_name(k)}, 0.0)" for k in PIVOT_OFFSETS) + " AS total FROM wide"
)

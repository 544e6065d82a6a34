"""Portfolio definitions and the demand rows each portfolio covers.

A portfolio names its own filter columns (``product_level`` and
``location_level``) as data.  Instead of an ``OR`` over candidate columns,
which would plan a nested-loop join, each demand row is expanded into its
``(product level, value)`` pairs and equi-joined to the member
list; the location test is a second equi-join on the value that the
portfolio's location column holds.  Overlapping portfolios each get their
own copy of a row.
"""

from __future__ import annotations

from typing import Iterable, Optional, Sequence, Tuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions import sqltext as _q
from demandlens.functions.expr import null_if_blank, split_list
from demandlens.operators.common import PID
from demandlens.sources.schemas import LOCATION_COLUMNS, PRODUCT_COLUMNS, QUANTITY_MEASURES

SCOPE_COLUMNS = (
    PID, "report_key", "catalog_number", "country", "business_unit", "franchise",
    "level5", "level6", "level7", "month",
) + QUANTITY_MEASURES


def portfolio_members(portfolios: DataFrame) -> DataFrame:
    """One row per ``(portfolio_id, side, value)``; ``level`` names the column.

    Lists split on commas with entries kept exactly as written, so ``' X'``
    and ``'X'`` differ.  A repeated entry gives one row; an empty list none.
    """
    def side(name: str, level: str, values: str) -> DataFrame:
        return portfolios.select(
            F.col(PID),
            F.lit(name).alias("side"),
            F.col(level).alias("level"),
            F.explode(split_list(values)).alias("value"),
        )

    return side("location", "location_level", "location_values").unionByName(
        side("product", "product_level", "product_values")
    )


def column_named(name: Column, columns: Iterable[str]) -> Column:
    """Value of the column whose name ``name`` holds (NULL for any other name).

    A CASE over the candidate names: cheaper per row than building a map.
    """
    out = None
    for c in columns:
        out = F.when(name == c, F.col(c)) if out is None else out.when(name == c, F.col(c))
    return F.lit(None).cast("string") if out is None else out


def report_key_column(report_level: Column) -> Column:
    """Value of the column named by ``report_level``; catalog number when it is NULL or empty."""
    names = PRODUCT_COLUMNS + LOCATION_COLUMNS
    level = F.coalesce(null_if_blank(report_level), F.lit("catalog_number"))
    return column_named(level, names)


def filtered_levels(members: DataFrame) -> Tuple[str, ...]:
    """The product columns that portfolios filter on."""
    levels = members.filter(F.col("side") == "product").agg(F.collect_set("level")).first()[0]
    return tuple(c for c in PRODUCT_COLUMNS if c in levels)


def scope_matches(
    demand: DataFrame, portfolios: DataFrame, product_levels: Optional[Sequence[str]] = None, how: str = "inner"
) -> DataFrame:
    """Each row once per portfolio that covers it, with that portfolio's id, ``convert_uom`` and ``report_level``.

    A row is in scope when its dataset is the portfolio's, its product column
    value is one of the product entries and its location column value one of
    the location entries.  Only those columns of ``demand`` are needed; others
    pass through.

    With ``how="left"`` rows in no scope stay too: each row also comes with a
    NULL portfolio id for every test that fails.  Spark can then broadcast only
    the report definitions, never ``demand``.
    """
    info = portfolios.select(
        PID,
        F.col("dataset").alias("_p_dataset"),
        "location_level",
        "product_level",
        "convert_uom",
        "report_level",
    )
    members = portfolio_members(portfolios)
    levels = tuple(product_levels) if product_levels is not None else filtered_levels(members)
    product = (
        members.filter(F.col("side") == "product")
        .join(info, PID)
        .filter(F.col("level") == F.col("product_level"))
        .select(PID, "_p_dataset", F.col("level").alias("_p_level"), F.col("value").alias("_p_value"),
                "location_level", "convert_uom", "report_level")
    )
    location = members.filter(F.col("side") == "location").select(
        F.col(PID).alias("_l_pid"), F.col("value").alias("_l_value")
    )
    if not levels:
        product = product.limit(0)
        levels = ("dataset",)

    if len(levels) == 1:
        rows = demand.withColumn("_d_level", F.lit(levels[0])).withColumn("_d_value", F.col(levels[0]))
    else:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("l"), F.col(c).alias("v")) for c in levels]))
        rows = (
            demand.withColumn("_pair", pairs)
            .withColumn("_d_level", F.col("_pair.l"))
            .withColumn("_d_value", F.col("_pair.v"))
            .drop("_pair")
        )

    in_product = rows.join(
        product,
        (rows["dataset"] == product["_p_dataset"])
        & (rows["_d_level"] == product["_p_level"])
        & (rows["_d_value"] == product["_p_value"]),
        how,
    )
    loc_value = column_named(F.col("location_level"), [c for c in LOCATION_COLUMNS if c in demand.columns])
    in_product = in_product.withColumn("_row_loc", loc_value)
    return in_product.join(
        location,
        (in_product[PID] == location["_l_pid"]) & (in_product["_row_loc"] == location["_l_value"]),
        how,
    ).withColumn(PID, F.col("_l_pid"))


def columns_in_use(portfolios: DataFrame) -> dict:
    """The demand columns that report definitions name: ``product``, ``location`` and ``report`` columns.

    At most one name per demand column comes back from the cluster.
    """
    level = F.coalesce(null_if_blank("report_level"), F.lit("catalog_number"))
    named = portfolios.agg(
        F.collect_set("product_level").alias("product"), F.collect_set("location_level").alias("location"),
        F.collect_set(level).alias("report"),
    ).first()
    known = PRODUCT_COLUMNS + LOCATION_COLUMNS
    return {
        "product": tuple(c for c in PRODUCT_COLUMNS if c in named["product"]),
        "location": tuple(c for c in LOCATION_COLUMNS if c in named["location"]),
        "report": tuple(c for c in known if c in named["report"]),
    }


def scope_index(demand: DataFrame, portfolios: DataFrame, used: dict) -> DataFrame:
    """Which portfolios cover which cell: one row per distinct cell of filter columns that any portfolio covers.

    ``portfolios`` lists them with their unit conversion and report level;
    ``scope_id`` is equal where that list is, so cells that the same portfolios
    cover can be summed together.  Scope is decided once per cell, not per row.
    """
    cell = ["dataset", *used["location"], *used["product"]]
    matches = scope_matches(demand.select(*cell).distinct(), portfolios, used["product"])
    covered = matches.groupBy(*cell).agg(F.array_sort(F.collect_list(F.struct(PID, "convert_uom", "report_level"))).alias("portfolios"))
    return covered.withColumn("scope_id", F.xxhash64("portfolios"))


def portfolio_scope(
    demand: DataFrame, portfolios: DataFrame, product_levels: Optional[Sequence[str]] = None
) -> DataFrame:
    """Each portfolio's conformed demand rows, with ``report_key`` attached and units converted.

    When ``convert_uom`` is 1 the eight quantities are multiplied by ``uom``.
    """
    convert = F.col("convert_uom") == 1
    measures = [F.when(convert, F.col(m) * F.col("uom")).otherwise(F.col(m)).alias(m) for m in QUANTITY_MEASURES]
    return scope_matches(demand, portfolios, product_levels).select(
        F.col(PID),
        report_key_column(F.col("report_level")).alias("report_key"),
        "catalog_number", "country", "business_unit", "franchise", "level5", "level6", "level7", "month",
        *measures,
    )


def override_hit(pairs: Sequence[Tuple[str, str]]) -> Column:
    """True when a row's ``(country, business_unit)`` is one of ``pairs``."""
    hit = F.lit(False)
    for country, unit in pairs:
        hit = hit | ((F.col("country") == country) & (F.col("business_unit") == unit))
    return F.coalesce(hit, F.lit(False))


def choose_brand_level(level5_rows: DataFrame, min_members: int = 10, keys: Sequence[str] = (PID,)) -> DataFrame:
    """Per portfolio (or other ``keys``): ``level6`` when it has fewer than ``min_members`` distinct level-5 values
    (NULL counting as one) or any row hit an override pair; else ``level5``.

    ``level5_rows`` carries ``keys``, ``level5`` and a boolean ``_override``.
    """
    counts = level5_rows.groupBy(*keys).agg(
        (F.count_distinct("level5") + F.max(F.col("level5").isNull().cast("int"))).cast("long").alias("level5_count"),
        F.bool_or("_override").alias("_forced"),
    )
    return counts.select(
        *keys,
        "level5_count",
        F.when((F.col("level5_count") < min_members) | F.col("_forced"), F.lit("level6"))
        .otherwise(F.lit("level5"))
        .alias("brand_level"),
    )


def brand_level_choice(scoped: DataFrame, override_pairs: Sequence[Tuple[str, str]] = (), min_members: int = 10) -> DataFrame:
    """Brand level per portfolio, decided from its scoped rows alone."""
    rows = scoped.select(PID, "level5", override_hit(override_pairs).alias("_override"))
    return choose_brand_level(rows, min_members)


# Reference SQL (DuckDB) for the tests: the same results stated in SQL over
# the input tables registered as views under their names.

_CONFORMED_CTE = (
    "conformed AS (SELECT dataset, division, area, group_region, region, country, catalog_number, sector, "
    "business_unit, franchise, product_line, level5, level6, level7, "
    "CAST(date_trunc('month', sales_date) AS DATE) AS month, uom, asp, actual, actual_value, df_l2, df_l1, df_l0, "
    "stat_l2, df_fcst, stat_fcst, stat_prelim, df_fcst_value "
    "FROM demand WHERE dataset IS NOT NULL AND sales_date IS NOT NULL)"
)
_MEMBERS_CTE = (
    "members AS (SELECT DISTINCT portfolio_id, 'location' AS side, location_level AS level, "
    "unnest(string_split(location_values, ',')) AS value FROM portfolios "
    "WHERE location_values IS NOT NULL AND location_values <> '' "
    "UNION ALL SELECT DISTINCT portfolio_id, 'product' AS side, product_level AS level, "
    "unnest(string_split(product_values, ',')) AS value FROM portfolios "
    "WHERE product_values IS NOT NULL AND product_values <> '')"
)
_MEASURES_SQL = ", ".join(
    f"CASE WHEN p.convert_uom = 1 THEN c.{m} * c.uom ELSE c.{m} END AS {m}" for m in QUANTITY_MEASURES
)
SCOPED_CTE = (
    "scoped AS (SELECT p.portfolio_id, "
    + _q.column_case("coalesce(nullif(p.report_level, ''), 'catalog_number')", PRODUCT_COLUMNS + LOCATION_COLUMNS, "c.")
    + " AS report_key, c.catalog_number, c.country, c.business_unit, c.franchise, c.level5, c.level6, c.level7, "
    "c.month, " + _MEASURES_SQL + " FROM conformed c JOIN portfolios p ON c.dataset = p.dataset "
    "WHERE EXISTS (SELECT 1 FROM members m WHERE m.portfolio_id = p.portfolio_id AND m.side = 'product' "
    "AND m.value = " + _q.column_case("p.product_level", PRODUCT_COLUMNS, "c.") + ") "
    "AND EXISTS (SELECT 1 FROM members m WHERE m.portfolio_id = p.portfolio_id AND m.side = 'location' "
    "AND m.value = " + _q.column_case("p.location_level", LOCATION_COLUMNS, "c.") + "))"
)
_CHOICE_CTE = (
    "choice AS (SELECT portfolio_id, CAST(count(DISTINCT level5) + max(CASE WHEN level5 IS NULL THEN 1 ELSE 0 END) "
    "AS BIGINT) AS level5_count, CASE WHEN count(DISTINCT level5) + max(CASE WHEN level5 IS NULL THEN 1 ELSE 0 END) "
    "< 10 THEN 'level6' ELSE 'level5' END AS brand_level FROM scoped GROUP BY portfolio_id)"
)
SCOPE_CTES = ", ".join([_CONFORMED_CTE, _MEMBERS_CTE, SCOPED_CTE, _CHOICE_CTE])

PORTFOLIO_LOAD_SQL = f"WITH {_MEMBERS_CTE} SELECT portfolio_id, side, level, value FROM members"
PORTFOLIO_SCOPE_SQL = f"WITH {SCOPE_CTES} SELECT * FROM scoped"
BRAND_LEVEL_CHOICE_SQL = f"WITH {SCOPE_CTES} SELECT * FROM choice"

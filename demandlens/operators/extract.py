"""The flat monthly demand extract built from the warehouse star schema.

Facts join the product, location and item-location matrix dimensions on
their surrogate keys (inner joins: a fact without a dimension row is
dropped), are filtered by month range, one location column and franchise,
and are summed per descriptive group.  Filters on dimension columns are
applied to the dimensions before the joins, and the month range is put on the
raw fact date so it reaches the file scan.  Joins are planned by Spark: AQE
broadcasts a dimension whose runtime size allows it and otherwise uses a
shuffle join, whose hot item key AQE's skew handling splits.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.expr import add_months, as_date, midnight, month_start
from demandlens.sources.schemas import (
    DEMAND_COLUMNS, DEMAND_MEASURES, FACT_MEASURES, LOCATION_COLUMNS, PRODUCT_COLUMNS,
)

GROUP_COLUMNS = LOCATION_COLUMNS + PRODUCT_COLUMNS + ("month", "item_id", "gim_item_id", "uom")


def in_months(fact: DataFrame, first_month, last_month) -> DataFrame:
    """Facts of ``first_month`` (None: no lower bound) to ``last_month``, both included."""
    facts = fact.filter(F.col("sales_date") < midnight(add_months(as_date(last_month).replace(day=1), 1)))
    if first_month is None:
        return facts
    return facts.filter(F.col("sales_date") >= midnight(first_month))


def star_rows(
    fact: DataFrame,
    product: DataFrame,
    location: DataFrame,
    matrix: DataFrame,
    first_month="2021-01-01",
    last_month="2025-12-01",
    location_column: Optional[str] = None,
    location_values: Sequence[str] = (),
    franchises: Sequence[str] = (),
) -> DataFrame:
    """Facts joined to their three dimensions and filtered, one row per fact, with ``month``."""
    facts = in_months(fact, first_month, last_month)
    prod = product.select("item_key", "item_id", "gim_item_id", *PRODUCT_COLUMNS, "uom")
    if franchises:
        prod = prod.filter(F.col("franchise").isin(*franchises))
    loc = location.select("location_key", *LOCATION_COLUMNS)
    if location_column and location_values:
        if location_column not in LOCATION_COLUMNS:
            raise ValueError(f"unknown location column: {location_column}")
        loc = loc.filter(F.col(location_column).isin(*location_values))
    joined = (
        facts.join(prod, "item_key", "inner")
        .join(loc, "location_key", "inner")
        .join(matrix.select("matrix_key"), "matrix_key", "inner")
    )
    return joined.withColumn("month", month_start("sales_date"))


def demand_extract(
    fact: DataFrame,
    product: DataFrame,
    location: DataFrame,
    matrix: DataFrame,
    dataset: str,
    first_month="2021-01-01",
    last_month="2025-12-01",
    location_column: Optional[str] = None,
    location_values: Sequence[str] = (),
    franchises: Sequence[str] = (),
) -> DataFrame:
    """The flat demand rows of dataset ``dataset``: eleven measure sums per descriptive group.

    Groups also split by item id, global item id and product unit factor,
    which are not output, so visible rows can repeat.  A measure that is NULL
    on every fact of a group stays NULL.
    """
    rows = star_rows(fact, product, location, matrix, first_month, last_month, location_column,
                     location_values, franchises)
    sums = rows.groupBy(*GROUP_COLUMNS).agg(*[F.sum(f).alias(d) for f, d in zip(FACT_MEASURES, DEMAND_MEASURES)])
    return sums.withColumn("dataset", F.lit(dataset)).select(*DEMAND_COLUMNS)


# Dataset name the extract job writes by default.
DEFAULT_DATASET = "implant_sys"

# Reference SQL (DuckDB) for the tests: default range, no filters, the default dataset name.
DEMAND_EXTRACT_SQL = (
    f"SELECT '{DEFAULT_DATASET}' AS dataset, " + ", ".join(f"l.{c}" for c in LOCATION_COLUMNS) + ", "
    + ", ".join(f"p.{c}" for c in PRODUCT_COLUMNS)
    + ", CAST(date_trunc('month', f.sales_date) AS DATE) AS month, p.uom, "
    + ", ".join(f"sum(f.{fm}) AS {dm}" for fm, dm in zip(FACT_MEASURES, DEMAND_MEASURES))
    + " FROM sales_fact f JOIN product_dim p ON f.item_key = p.item_key JOIN location_dim l "
    "ON f.location_key = l.location_key JOIN matrix_dim m ON f.matrix_key = m.matrix_key "
    "WHERE f.sales_date >= TIMESTAMP '2021-01-01' AND f.sales_date < TIMESTAMP '2026-01-01' "
    "GROUP BY " + ", ".join(f"l.{c}" for c in LOCATION_COLUMNS) + ", " + ", ".join(f"p.{c}" for c in PRODUCT_COLUMNS)
    + ", CAST(date_trunc('month', f.sales_date) AS DATE), p.item_id, p.gim_item_id, p.uom"
)

"""Data-quality checks on the warehouse, the demand table and the portfolio definitions.

Each check is one Spark aggregation over the whole table; none collects rows
to the driver.  They explain results that would otherwise look wrong in a
report: facts silently dropped by the extract, items split across brands,
rows counted twice, definitions that match nothing or overlap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.expr import month_between, stripped
from demandlens.functions import sqltext as _q
from demandlens.operators.common import PID
from demandlens.operators.rollup import DEFAULT_AS_OF, ROLLUP_CTES
from demandlens.operators.scope import SCOPE_CTES, portfolio_members
from demandlens.sources.schemas import (
    DEMAND_COLUMNS, LOCATION_COLUMNS, PRODUCT_COLUMNS, PRODUCT_HIERARCHY,
)
from demandlens.sources.workspace import staged


def fact_orphan_check(fact: DataFrame, product: DataFrame, location: DataFrame, matrix: DataFrame) -> DataFrame:
    """Facts the star join would drop, per dimension: rows and distinct keys without a dimension row.

    Facts are counted per key first, so a join sees each key once.
    """
    kinds = (("item", "item_key", product), ("location", "location_key", location), ("matrix", "matrix_key", matrix))
    orphans = [
        fact.groupBy(key).agg(F.count(F.lit(1)).alias("_facts")).join(dim.select(key), key, "left_anti").agg(
            F.lit(kind).alias("kind"),
            F.coalesce(F.sum("_facts"), F.lit(0)).cast("long").alias("orphan_facts"),
            F.count(key).alias("orphan_keys"),
        )
        for kind, key, dim in kinds
    ]
    return reduce(DataFrame.unionByName, orphans)


def item_path_conflicts(demand: DataFrame) -> DataFrame:
    """Items whose rows carry more than one product hierarchy path (NULL is a value)."""
    path = F.struct(*[F.col(c) for c in PRODUCT_HIERARCHY])
    g = demand.groupBy("dataset", "catalog_number").agg(
        F.count_distinct(path).alias("paths"),
        F.count(F.lit(1)).alias("rows"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )
    return g.filter(F.col("paths") > 1)


DUPLICATE_KEY = LOCATION_COLUMNS + PRODUCT_COLUMNS + ("month",)


def demand_duplicate_check(demand: DataFrame) -> DataFrame:
    """Per dataset: rows, exact repeats beyond the first copy, key groups, and keys with differing rows."""
    copies = demand.groupBy(*DEMAND_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    keys = copies.groupBy("dataset", *DUPLICATE_KEY).agg(
        F.sum("_copies").alias("_rows"),
        F.sum(F.col("_copies") - 1).alias("_repeats"),
        F.count(F.lit(1)).alias("_variants"),
    )
    return keys.groupBy("dataset").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_repeats").cast("long").alias("repeated_rows"),
        F.count(F.lit(1)).alias("key_groups"),
        F.sum((F.col("_variants") > 1).cast("long")).alias("multi_row_keys"),
    )


def portfolio_validate(portfolios: DataFrame, demand: DataFrame, scoped: DataFrame) -> DataFrame:
    """Problems that make a report definition unusable, as a sorted list of codes."""
    datasets = demand.select("dataset").distinct().withColumn("_known", F.lit(True))
    with_rows = scoped.select(PID).distinct().withColumn("_has_rows", F.lit(True))
    p = portfolios.join(datasets, "dataset", "left").join(with_rows, PID, "left")
    blank_report = F.col("report_level").isNull() | (F.col("report_level") == "")
    codes = F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_dataset")),
        F.when(~F.coalesce(F.col("location_level").isin(*LOCATION_COLUMNS), F.lit(False)), F.lit("bad_location_level")),
        F.when(~F.coalesce(F.col("product_level").isin(*PRODUCT_COLUMNS), F.lit(False)), F.lit("bad_product_level")),
        F.when(~blank_report & ~F.col("report_level").isin(*PRODUCT_COLUMNS), F.lit("bad_report_level")),
        F.when(~F.coalesce(F.col("convert_uom").isin(0, 1), F.lit(False)), F.lit("bad_convert_uom")),
        F.when(F.col("_has_rows").isNull(), F.lit("no_rows")),
    )
    problems = F.array_sort(F.array_compact(codes))
    return p.select(PID, (F.size(problems) == 0).alias("valid"), problems.alias("problems"))


def _distinct_with_null(c: str):
    """Distinct values of ``c`` with NULL counted as one value."""
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("long"))


def portfolio_coverage(portfolios: DataFrame, scoped: DataFrame, rollup: DataFrame, top: DataFrame,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per portfolio: scoped rows, items, months, items in the 25-month window and how many the cap cuts."""
    s = scoped.groupBy(PID).agg(
        F.count(F.lit(1)).alias("scoped_rows"),
        _distinct_with_null("report_key").alias("items"),
        F.count_distinct("month").alias("months"),
    )
    w = rollup.filter(month_between("month", as_of, -12, 12)).groupBy(PID).agg(
        _distinct_with_null("report_key").alias("window_items")
    )
    t = top.groupBy(PID).agg(F.count(F.lit(1)).alias("panel_items"))
    out = portfolios.select(PID).join(s, PID, "left").join(w, PID, "left").join(t, PID, "left")
    counts = ("scoped_rows", "items", "months", "window_items", "panel_items")
    out = out.select(PID, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    return out.withColumn("cut_items", F.col("window_items") - F.col("panel_items"))


# The columns a scope can test.
CELL = ("dataset",) + LOCATION_COLUMNS + PRODUCT_COLUMNS


def demand_cells(demand: DataFrame) -> DataFrame:
    """Demand rows and orders per combination of the columns a scope can test.

    Rows of one cell are covered by the same portfolios, so coverage is
    decided on cells, of which there are far fewer than rows.
    """
    return demand.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.coalesce(F.col("actual"), F.lit(0.0))).alias("actual")
    )


def uncovered_demand(scoped_cells: DataFrame) -> DataFrame:
    """Demand that no portfolio reviews, per dataset, franchise and country.

    ``scoped_cells`` has each of :func:`demand_cells` at least once, with a
    portfolio id wherever a portfolio covers it and NULL ids besides.
    """
    marked = scoped_cells.groupBy(*CELL).agg(
        F.max("rows").alias("rows"), F.max("actual").alias("actual"), F.bool_or(F.col(PID).isNotNull()).alias("_covered")
    )
    open_value = lambda c: F.when(~F.col("_covered"), F.col(c))
    groups = marked.groupBy("dataset", "franchise", "country").agg(
        F.sum("rows").alias("rows"),
        F.sum(open_value("rows")).alias("uncovered_rows"),
        F.count_distinct(open_value("catalog_number")).alias("uncovered_items"),
        F.sum(open_value("actual")).alias("uncovered_actual"),
    )
    return groups.filter(F.col("uncovered_rows") > 0)


def demand_restatement_check(demand: DataFrame, facts: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Item-months whose stored orders differ from the warehouse's by more than ``tolerance`` units.

    ``demand`` is conformed demand and ``facts`` the joined warehouse facts of
    the same months.  A side without rows is NULL and counts as 0.
    """
    none = F.lit(None).cast("double")
    orders = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    key = ("catalog_number", "month")
    sides = demand.select(*key, orders("actual").alias("stored"), none.alias("warehouse")).unionByName(
        facts.select(*key, none.alias("stored"), orders("act_orders").alias("warehouse"))
    )
    sums = sides.groupBy(*key).agg(
        F.sum("stored").alias("stored_actual"), F.sum("warehouse").alias("warehouse_actual")
    )
    return sums.filter(F.abs(orders("stored_actual") - orders("warehouse_actual")) > tolerance)


def portfolio_overlap(scoped_cells: DataFrame) -> DataFrame:
    """Pairs of portfolios whose scopes share demand rows, with the shared rows and their actual.

    ``scoped_cells`` has each of :func:`demand_cells` once per portfolio that
    covers it.  Cells are reduced to the set of portfolios holding them, and
    those sets are summed before pairs are formed.
    """
    per_cell = scoped_cells.groupBy(*CELL).agg(
        F.max("rows").alias("_rows"), F.max("actual").alias("_actual"), F.array_sort(F.collect_set(PID)).alias("_pids")
    )
    per_set = per_cell.filter(F.size("_pids") > 1).groupBy("_pids").agg(
        F.sum("_rows").alias("_rows"), F.sum("_actual").alias("_actual")
    )
    a = per_set.select("_pids", "_rows", "_actual", F.posexplode("_pids").alias("_ia", "portfolio_a"))
    ab = a.select("*", F.posexplode("_pids").alias("_ib", "portfolio_b")).filter(F.col("_ia") < F.col("_ib"))
    return ab.groupBy("portfolio_a", "portfolio_b").agg(
        F.sum("_rows").cast("long").alias("shared_rows"), F.sum("_actual").alias("shared_actual")
    )


def portfolio_entry_check(demand: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Entries of report definitions that match no demand row of their dataset, with the stored spelling probably meant.

    ``suggestions`` are stored values that differ from the entry only in case or in
    white space around them; ``missed_rows`` counts the rows that hold one of them
    and that the portfolio's list doesn't name either.
    """
    members = portfolio_members(portfolios).join(portfolios.select(PID, "dataset"), PID)
    text = ("dataset",) + LOCATION_COLUMNS + PRODUCT_COLUMNS
    levels = [r[0] for r in members.select("level").distinct().collect() if r[0] in text]  # at most one per column
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("level"), F.col(c).alias("value")) for c in levels or ["dataset"]]))
    stored = demand.select("dataset", pairs.alias("_p")).groupBy("dataset", "_p.level", "_p.value").agg(F.count("*").alias("_rows"))
    stored = staged(stored.filter("value is not null"), "stored-values")
    unmatched = members.join(stored, ["dataset", "level", "value"], "left_anti").withColumn("_plain", F.lower(stripped("value")))
    meant = stored.select("dataset", "level", F.lower(stripped("value")).alias("_plain"), F.col("value").alias("_meant"), "_rows")
    named = members.select(PID, "side", F.col("value").alias("_meant"), F.lit(True).alias("_named"))
    found = unmatched.join(meant, ["dataset", "level", "_plain"], "left").join(named, [PID, "side", "_meant"], "left")
    return found.groupBy(PID, "side", "level", "value").agg(
        F.array_sort(F.collect_set("_meant")).alias("suggestions"),
        F.coalesce(F.sum(F.when(F.col("_named").isNull(), F.col("_rows"))), F.lit(0)).alias("missed_rows"),
    )


# Reference SQL (DuckDB) for the tests.
FACT_ORPHAN_CHECK_SQL = (
    "SELECT 'item' AS kind, count(*) AS orphan_facts, count(DISTINCT f.item_key) AS orphan_keys FROM sales_fact f "
    "WHERE NOT EXISTS (SELECT 1 FROM product_dim d WHERE d.item_key = f.item_key) UNION ALL "
    "SELECT 'location', count(*), count(DISTINCT f.location_key) FROM sales_fact f "
    "WHERE NOT EXISTS (SELECT 1 FROM location_dim d WHERE d.location_key = f.location_key) UNION ALL "
    "SELECT 'matrix', count(*), count(DISTINCT f.matrix_key) FROM sales_fact f "
    "WHERE NOT EXISTS (SELECT 1 FROM matrix_dim d WHERE d.matrix_key = f.matrix_key)"
)
_CONFORMED = (
    "conformed AS (SELECT * EXCLUDE (sales_date), CAST(date_trunc('month', sales_date) AS DATE) AS month "
    "FROM demand WHERE dataset IS NOT NULL AND sales_date IS NOT NULL)"
)
ITEM_PATH_CONFLICTS_SQL = (
    f"WITH {_CONFORMED} SELECT dataset, catalog_number, count(DISTINCT ("
    + ", ".join(PRODUCT_HIERARCHY)
    + ")) AS paths, count(*) AS rows, min(month) AS first_month, max(month) AS last_month FROM conformed "
    "GROUP BY dataset, catalog_number HAVING count(DISTINCT (" + ", ".join(PRODUCT_HIERARCHY) + ")) > 1"
)
DEMAND_DUPLICATE_CHECK_SQL = (
    f"WITH {_CONFORMED}, copies AS (SELECT *, count(*) AS c FROM conformed GROUP BY ALL), "
    "keys AS (SELECT dataset, " + ", ".join(DUPLICATE_KEY) + ", sum(c) AS r, sum(c - 1) AS rep, count(*) AS v "
    "FROM copies GROUP BY ALL) SELECT dataset, CAST(sum(r) AS BIGINT) AS rows, CAST(sum(rep) AS BIGINT) AS repeated_rows, "
    "count(*) AS key_groups, CAST(sum(CASE WHEN v > 1 THEN 1 ELSE 0 END) AS BIGINT) AS multi_row_keys FROM keys "
    "GROUP BY dataset"
)
_VALID_SQL = (
    "SELECT p.portfolio_id, list_sort(list_filter([CASE WHEN NOT EXISTS (SELECT 1 FROM demand d WHERE d.dataset = "
    "p.dataset) THEN 'unknown_dataset' END, CASE WHEN coalesce(p.location_level IN ("
    + ", ".join(f"'{c}'" for c in LOCATION_COLUMNS) + "), false) THEN NULL ELSE 'bad_location_level' END, "
    "CASE WHEN coalesce(p.product_level IN (" + ", ".join(f"'{c}'" for c in PRODUCT_COLUMNS)
    + "), false) THEN NULL ELSE 'bad_product_level' END, CASE WHEN p.report_level IS NULL OR p.report_level = '' "
    "OR p.report_level IN (" + ", ".join(f"'{c}'" for c in PRODUCT_COLUMNS) + ") THEN NULL ELSE 'bad_report_level' END, "
    "CASE WHEN coalesce(p.convert_uom IN (0, 1), false) THEN NULL ELSE 'bad_convert_uom' END, "
    "CASE WHEN NOT EXISTS (SELECT 1 FROM scoped s WHERE s.portfolio_id = p.portfolio_id) THEN 'no_rows' END], "
    "lambda x: x IS NOT NULL)) AS problems FROM portfolios p"
)
PORTFOLIO_VALIDATE_SQL = (
    f"WITH {SCOPE_CTES}, v AS ({_VALID_SQL}) SELECT portfolio_id, len(problems) = 0 AS valid, problems FROM v"
)
PORTFOLIO_COVERAGE_SQL = (
    f"WITH {ROLLUP_CTES}, s AS (SELECT portfolio_id, count(*) AS scoped_rows, count(DISTINCT report_key) + "
    "max(CASE WHEN report_key IS NULL THEN 1 ELSE 0 END) AS items, count(DISTINCT month) AS months FROM scoped "
    "GROUP BY portfolio_id), w AS (SELECT portfolio_id, count(DISTINCT report_key) + max(CASE WHEN report_key IS NULL "
    "THEN 1 ELSE 0 END) AS window_items FROM rollup WHERE " + _q.between("month", -12, 12) + " GROUP BY portfolio_id), "
    "t AS (SELECT portfolio_id, count(*) AS panel_items FROM top GROUP BY portfolio_id) "
    "SELECT p.portfolio_id, coalesce(scoped_rows, 0) AS scoped_rows, coalesce(items, 0) AS items, "
    "coalesce(months, 0) AS months, coalesce(window_items, 0) AS window_items, coalesce(panel_items, 0) AS panel_items, "
    "coalesce(window_items, 0) - coalesce(panel_items, 0) AS cut_items FROM portfolios p LEFT JOIN s USING "
    "(portfolio_id) LEFT JOIN w USING (portfolio_id) LEFT JOIN t USING (portfolio_id)"
)
PORTFOLIO_OVERLAP_SQL = (
    "WITH conformed AS (SELECT * EXCLUDE (sales_date), CAST(date_trunc('month', sales_date) AS DATE) AS month, "
    "row_number() OVER () AS _rid FROM demand WHERE dataset IS NOT NULL AND sales_date IS NOT NULL), "
    + SCOPE_CTES.split("), ", 1)[1].replace("c.month, ", "c.month, c._rid, c.actual AS raw_actual, ", 1)
    + " SELECT a.portfolio_id AS portfolio_a, b.portfolio_id AS portfolio_b, count(*) AS shared_rows, "
    "sum(coalesce(a.raw_actual, 0)) AS shared_actual FROM scoped a JOIN scoped b ON a._rid = b._rid "
    "AND a.portfolio_id < b.portfolio_id GROUP BY ALL"
)

DEMAND_RESTATEMENT_CHECK_SQL = f"""
WITH stored AS (
    SELECT catalog_number, CAST(date_trunc('month', sales_date) AS DATE) AS month, sum(coalesce(actual, 0)) AS s
    FROM demand WHERE dataset IS NOT NULL AND sales_date < {_q.month(-1)} GROUP BY ALL
), warehouse AS (
    SELECT catalog_number, CAST(date_trunc('month', sales_date) AS DATE) AS month, sum(coalesce(act_orders, 0)) AS w
    FROM sales_fact JOIN product_dim USING (item_key) JOIN location_dim USING (location_key)
    JOIN (SELECT matrix_key FROM matrix_dim) USING (matrix_key) WHERE sales_date < {_q.month(-1)} GROUP BY ALL
)
SELECT coalesce(a.catalog_number, b.catalog_number) AS catalog_number, coalesce(a.month, b.month) AS month,
       s AS stored_actual, w AS warehouse_actual
FROM stored a FULL JOIN warehouse b ON a.catalog_number IS NOT DISTINCT FROM b.catalog_number AND a.month = b.month
WHERE abs(coalesce(s, 0) - coalesce(w, 0)) > 0.5
"""
UNCOVERED_DEMAND_SQL = (
    "WITH conformed AS (SELECT * EXCLUDE (sales_date), CAST(date_trunc('month', sales_date) AS DATE) AS month, "
    "row_number() OVER () AS _rid FROM demand WHERE dataset IS NOT NULL AND sales_date IS NOT NULL), "
    + SCOPE_CTES.split("), ", 1)[1].replace("c.month, ", "c.month, c._rid, ", 1)
    + ", rows AS (SELECT *, _rid NOT IN (SELECT _rid FROM scoped) AS uncovered FROM conformed) "
    "SELECT dataset, franchise, country, count(*) AS rows, count(*) FILTER (WHERE uncovered) AS uncovered_rows, "
    "count(DISTINCT catalog_number) FILTER (WHERE uncovered) AS uncovered_items, "
    "sum(coalesce(actual, 0)) FILTER (WHERE uncovered) AS uncovered_actual FROM rows GROUP BY ALL "
    "HAVING uncovered_rows > 0"
)
_STORED_VALUES = " UNION ALL ".join(
    f"SELECT dataset, '{c}' AS level, {c} AS value, count(*) AS n FROM conformed WHERE {c} IS NOT NULL GROUP BY ALL"
    for c in ("dataset",) + LOCATION_COLUMNS + PRODUCT_COLUMNS
)
_PLAIN = "lower(regexp_replace({}.value, '^\\s+|\\s+$', '', 'g'))"
PORTFOLIO_ENTRY_CHECK_SQL = (
    f"WITH {SCOPE_CTES}, stored AS ({_STORED_VALUES}), lists AS (SELECT m.*, p.dataset FROM members m JOIN portfolios p USING (portfolio_id)) "
    "SELECT m.portfolio_id, m.side, m.level, m.value, coalesce(list(s.value ORDER BY s.value) FILTER (WHERE s.value IS NOT NULL), []) AS suggestions, "
    "coalesce(sum(s.n) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lists o WHERE o.portfolio_id = m.portfolio_id AND o.side = m.side "
    "AND o.value = s.value)), 0) AS missed_rows FROM lists m LEFT JOIN stored s ON s.dataset = m.dataset AND s.level = m.level "
    f"AND {_PLAIN.format('s')} = {_PLAIN.format('m')} WHERE NOT EXISTS (SELECT 1 FROM stored x WHERE x.dataset = m.dataset "
    "AND x.level = m.level AND x.value = m.value) GROUP BY ALL"
)

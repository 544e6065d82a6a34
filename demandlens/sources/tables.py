"""Readers for the input tables, with declared schemas.

Every reader takes a path; nothing here names a fixed location.  The
conformed demand is the single entry point the portfolio jobs read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.functions.expr import midnight, month_start
from demandlens.sources import schemas as S

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet dataset per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_raw_demand(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Scan a demand dataset as stored, with its declared schema.

    ``format='csv'`` reads CSV text with a header row, ISO timestamps, empty
    fields as NULL and RFC 4180 quoting; text keeps its white space.
    """
    if format == "parquet":
        return read_parquet(spark, path, S.DEMAND_RAW)
    if format == "csv":
        return (
            spark.read.schema(S.DEMAND_RAW)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", "")
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
            .option("encoding", "UTF-8")
            .csv(path)
        )
    raise ValueError(f"unsupported demand format: {format}")


def placeable(raw: DataFrame) -> "F.Column":
    return F.col("dataset").isNotNull() & F.col("sales_date").isNotNull()


def conform(raw: DataFrame) -> DataFrame:
    """Rows that can be placed in a month, with ``month`` the first day of ``sales_date``'s month.

    Text is not trimmed or case-folded, NULL measures stay NULL and repeated
    rows stay repeated.
    """
    return raw.filter(placeable(raw)).select(
        *[F.col(c) for c in S.DEMAND_DESCRIPTIVE],
        month_start("sales_date").alias("month"),
        *[F.col(c) for c in ("uom",) + S.DEMAND_MEASURES],
    )


def quarantined(raw: DataFrame) -> DataFrame:
    """Rows set aside by :func:`conform`: NULL dataset or NULL sales date."""
    return raw.filter(~placeable(raw))


def read_demand(spark: SparkSession, path: str, format: str = "parquet", before=None) -> DataFrame:
    """Conformed demand read from a raw demand dataset.

    ``before`` (a month start) keeps only months before it; the bound is put
    on the raw ``sales_date`` so that it reaches the file scan.
    """
    raw = read_raw_demand(spark, path, format)
    if before is not None:
        raw = raw.filter(F.col("sales_date") < midnight(before))
    return conform(raw)


# Reference SQL (DuckDB) for the tests: the conformed demand rows.
CONFORMED_DEMAND_SQL = (
    "SELECT " + ", ".join(S.DEMAND_DESCRIPTIVE) + ", CAST(date_trunc('month', sales_date) AS DATE) AS month, uom, "
    + ", ".join(S.DEMAND_MEASURES) + " FROM demand WHERE dataset IS NOT NULL AND sales_date IS NOT NULL"
)


def read_portfolios(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Report definitions, one row per portfolio."""
    if format == "parquet":
        return read_parquet(spark, path, S.PORTFOLIOS)
    return spark.read.schema(S.PORTFOLIOS).format(format).option("header", True).load(path)


def read_star(spark: SparkSession, tables_dir: str):
    """The four star-schema tables: facts, product, location and matrix dimensions."""
    return (
        read_parquet(spark, table_path(tables_dir, "sales_fact"), S.SALES_FACT),
        read_parquet(spark, table_path(tables_dir, "product_dim"), S.PRODUCT_DIM),
        read_parquet(spark, table_path(tables_dir, "location_dim"), S.LOCATION_DIM),
        read_parquet(spark, table_path(tables_dir, "matrix_dim"), S.MATRIX_DIM),
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The metric history as a flat table in either layout; missing columns are NULL."""
    return read_parquet(spark, path, S.HISTORY)


def read_usage_events(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, S.USAGE_EVENTS)


def read_scope_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, S.SCOPE_SNAPSHOTS)

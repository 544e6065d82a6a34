"""Document sink: one JSON folder per portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_documents(docs: DataFrame, path: str) -> None:
    """Writes documents partitioned by portfolio, replacing only the portfolios written.

    A rerun rewrites the same portfolio folders, so it leaves the same documents.
    """
    (
        docs.repartition("portfolio_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy("portfolio_id")
        .json(path)
    )


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads documents back with the columns and types they were written with."""
    return spark.read.schema(schema).json(path).select(*schema.fieldNames())

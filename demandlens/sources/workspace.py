"""Where jobs put the files they write: a folder under the cluster's shared checkpoint folder.

The folder comes from the session's ``spark.checkpoint.dir`` (or the
SparkContext checkpoint folder), which on a cluster names storage every
executor can reach.  Nothing falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/demandlens/{name}/{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once under the shared folder and reads it back, so that nothing recomputes it."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Exact deduplication by progressive refinement: length, then a hash of the beginning, then a hash of everything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.common import table, without_spaces
from demandlens.sources.workspace import staged

SIZE_KEYS = ["size", "head"]
FULL_KEYS = [*SIZE_KEYS, "text_sha256"]


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", head_chars: int = 256) -> DataFrame:
    """Group texts that are equal once white space is deleted, and choose the row of each group that stays.

    The first pass reads lengths and the hash of the first ``head_chars``
    characters; rows whose pair of the two is unique are settled.  Only groups
    that survive are compared by the SHA-256 of the whole text.  That hash is
    taken inside the scan, so no text ever crosses the network.

    The longest original text stays, then the smallest id.  A null text counts
    as empty, and all empty texts are equal.  Repeated rows are copies of one
    another; a null id loses against any other.  Extra columns are ignored.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("raw"))
    texts = texts.select("doc_id", F.length("raw").alias("points"), without_spaces(F.col("raw")).alias("squeezed"))
    size, head = F.octet_length("squeezed").alias("size"), F.xxhash64(F.substring("squeezed", 1, head_chars)).alias("head")

    alike = texts.select(size, head).groupBy(*SIZE_KEYS).agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    # Written, so that the join below shuffles both sides and Spark can split a hot group.
    alike = staged(alike, "alike_heads")
    hashed = staged(texts.select("doc_id", "points", size, head, F.sha2("squeezed", 256).alias("text_sha256")), "text_hashes")
    best = F.max(F.struct("points", (-F.col("doc_id")).alias("id")))
    groups = hashed.join(alike, SIZE_KEYS, "left_semi").groupBy(*FULL_KEYS).agg(F.count("*").alias("n"), best.alias("best"))
    groups = staged(groups.filter("n > 1").select(*FULL_KEYS, "n", (-F.col("best.id")).alias("best_id")), "copy_groups")
    keep = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("best_id"))
    return hashed.join(groups, FULL_KEYS, "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(table(spark, tables_dir, "documents"))


#: The same result in DuckDB SQL.
DOCUMENT_COPIES_SQL = r"""
WITH t AS (
    SELECT doc_id, length(coalesce(text, '')) AS points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY points DESC, doc_id) AS kept,
       text_sha256
FROM t
"""

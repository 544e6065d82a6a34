"""Removal of lines that many documents share: range-partitioned line hashes and sparse bitmaps per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.common import LOWER, SPACES, UPPER, table, unused
from demandlens.sources.workspace import staged

LINE = ["line_hash", "line_check"]


def dropped_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """For each text with lines to drop, a bitmap of them: ``row_key``, ``masks`` (map from line number / 64 to 64 bits).

    Lines count as equal when they are after stripping white space and
    lower-casing A-Z.  Lines of at least ``min_chars`` characters that at least
    ``min_docs`` documents hold stay only in the document with the largest id.

    Line hashes (128 bits) are range-partitioned together with the document, so
    a line that a third of all documents hold is spread over many tasks; equal
    lines of one document arrive next to each other and become one entry.  Only
    hashes, ids and line numbers are shuffled, never text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(id_col), text).alias("row_key"), F.posexplode(F.split(text, "\n")).alias("line", "words"))
    key = F.translate(F.btrim("words", F.lit(SPACES)), UPPER, LOWER)
    lines = lines.select("doc_id", "row_key", "line", key.alias("key")).filter(F.length("key") >= min_chars)
    entries = lines.select(F.xxhash64("key").alias("line_hash"), F.xxhash64(F.lit(1), "key").alias("line_check"), "doc_id", "row_key", "line")
    held = entries.repartitionByRange(*LINE, "row_key").groupBy(*LINE, "row_key").agg(F.first("doc_id").alias("doc_id"), F.collect_list("line").alias("lines"))
    held = staged(held, "held_lines")
    shared = held.groupBy(*LINE).agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc")).filter(F.col("docs") >= min_docs)
    shared = staged(shared.drop("docs"), "shared_lines")
    gone = held.join(shared, LINE).filter(~F.col("doc_id").eqNullSafe(F.col("last_doc"))).select("row_key", F.explode("lines").alias("line"))
    bit = F.expr("shiftleft(1L, line % 64)")
    masks = gone.groupBy("row_key", F.expr("line div 64").cast("int").alias("part")).agg(F.bit_or(bit).alias("mask"))
    return masks.groupBy("row_key").agg(F.map_from_entries(F.collect_list(F.struct("part", "mask"))).alias("masks"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5, counts: bool = True) -> DataFrame:
    """``docs`` with the lines that other documents also hold removed from ``text_col``.

    See `dropped_lines` for which lines go.  A null or empty text is one empty
    line and becomes an empty text.  Rows that repeat an id with the same text
    count as one document; the empty table gives an empty table.  With ``counts``,
    ``n_lines`` (before) and ``n_dropped`` are added, in place of any columns of
    those names.  All other columns pass through.
    """
    key, masks = unused("row_key", docs), unused("masks", docs)
    bitmaps = dropped_lines(docs, id_col, text_col, min_chars, min_docs)
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = docs.withColumn(key, F.xxhash64(F.col(id_col), text))
    marked = marked.join(bitmaps.toDF(key, masks), key, "left").drop(key)
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda _, i: F.coalesce(F.getbit(F.col(masks)[F.floor(i / 64).cast("int")], i % 64), F.lit(0)) == 0)
    if counts:
        dropped = F.aggregate(F.map_values(masks), F.lit(0).cast("long"), lambda n, mask: n + F.bit_count(mask))
        marked = marked.withColumn("n_lines", F.size(lines).cast("long")).withColumn("n_dropped", F.coalesce(dropped, F.lit(0)).cast("long"))
    return marked.withColumn(text_col, F.when(F.col(masks).isNull(), text).otherwise(F.array_join(kept, "\n"))).drop(masks)


def document_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before and dropped, and the hash of what stays, for every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: The same result in DuckDB SQL.
DOCUMENT_LINE_COUNTS_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents
), keyed AS (
    SELECT *, translate(regexp_replace(regexp_replace(line, '^[\x20\x09-\x0D]+', ''), '[\x20\x09-\x0D]+$', ''),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS last_doc FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
    SELECT k.*, s.key IS NOT NULL AND k.doc_id <> s.last_doc AS gone FROM keyed k LEFT JOIN shared s USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""

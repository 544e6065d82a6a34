"""Prepares a corpus for training: drops poor texts, repeated lines, near copies and benchmark items, then encodes the rest.

Each stage takes any documents with the columns doc_id and text.  A null text
counts as empty, a document without an id is never dropped, rows that share an
id are kept or dropped together, and all other columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.byte_pairs import encode_texts
from demandlens.llm.common import table, tokenizer_file
from demandlens.llm.contamination import contaminated
from demandlens.llm.quality import quality_scores
from demandlens.llm.repeated_lines import without_repeated_lines
from demandlens.llm.similar_sets import similar_documents
from demandlens.sources.workspace import staged


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality classifier scores at least 0.5."""
    poor = quality_scores(docs, table(spark, tables_dir, "labels")).filter("score < 0.5")
    return docs.join(poor.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep every document, without the lines that other documents also hold."""
    kept = without_repeated_lines(docs, counts=False)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    copies = similar_documents(docs).filter("component_id <> doc_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that contain no item of the benchmark."""
    found = contaminated(docs, table(spark, tables_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each text by its token ids, packed as little-endian unsigned 32-bit integers, and count them.

    The results ``ids`` and ``n_tokens`` replace columns of those names.
    """
    encoded = encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.withColumn("n_tokens", F.expr("octet_length(ids) div 4"))


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_items),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read by the next."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), "corpus")
    return docs

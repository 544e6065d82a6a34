"""Ids and extra columns stay intact in every operation, and each stage of the corpus pipeline does its own work.

All texts are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from demandlens.llm import byte_pairs, contamination, html_text, quality, repeated_lines, toxicity
from demandlens.llm.common import tokenizer_file

#: An id that a double can't hold, next to a null.
LONG_ID = 4611686018427387905
ITEM = "A train leaves the old station with 120 people and drives 35 km to Berlin before 60 of them get off there"
CLASHES = ["shared", "wrapper", "_host", "host", "masks", "_masks", "n_lines", "row_key", "decoded", "part", "window", "size", "score", "words"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(LONG_ID, ITEM), (None, ITEM), (LONG_ID + 2, None), (LONG_ID + 4, "")]
    found = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    return found.withColumns({name: F.lit(LONG_ID) for name in CLASHES})


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=str)


def test_ids_next_to_nulls_keep_every_digit(spark, docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    labels = spark.createDataFrame([(LONG_ID, 1, 1), (LONG_ID + 2, 0, 0)], "doc_id long, quality int, toxic int")
    pages = docs.withColumns({"url": F.lit("http://a.example/"), "html": F.col("text")})
    items = spark.createDataFrame([(LONG_ID, ITEM), (None, ITEM)], "item_id long, text string")
    want = ids(docs)
    for found in (
        byte_pairs.decode_ids(byte_pairs.encode_texts(docs, path), path),
        html_text.main_text(pages),
        repeated_lines.without_repeated_lines(docs),
        quality.quality_scores(docs, labels),
        toxicity.toxicity_scores(docs, labels),
    ):
        assert ids(found) == want
        assert len(set(found.columns)) == len(found.columns)
    assert {(r.doc_id, r.item_id) for r in contamination.contaminated(docs, items).collect()} == {(LONG_ID, LONG_ID), (None, LONG_ID)}


def test_extra_columns_pass_through(spark, docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    pages = docs.withColumns({"url": F.lit("http://a.example/"), "html": F.col("text")})
    for found in (byte_pairs.encode_texts(docs, path), html_text.main_text(pages), repeated_lines.without_repeated_lines(docs, counts=False)):
        assert {tuple(r) for r in found.select(CLASHES).collect()} == {(LONG_ID,) * len(CLASHES)}


def test_attributes_with_stray_quotes_are_markup(spark):
    page = "<article><p data-note=it's>Text</p><p title='a > b'>more</p><p class=\"x\" '>end</p></article>"
    found = html_text.main_text(spark.createDataFrame([(1, "http://a.example/", page)], "page_id long, url string, html string"))
    assert found.first().text == "Text\nmore\nend"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good and poor texts with labels, shared lines, a near copy, a benchmark item, and odd rows."""
    rnd = random.Random(5)
    folder = str(tmp_path_factory.mktemp("corpus"))
    sentence = lambda: " ".join("".join(rnd.choices("abcdefghij", k=rnd.randint(2, 9))) for _ in range(12))
    good = lambda: "".join(sentence() + rnd.choice([". ", ".\n"]) for _ in range(6))
    poor = lambda: " ".join(rnd.choice(["$$$", "###", "WIN!!", "||"]) * 3 for _ in range(60))
    rows = [(i, good() if i % 2 else poor()) for i in range(400)]
    spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, quality int").coalesce(1).write.parquet(f"{folder}/labels.parquet")
    line = "All rights are reserved by the people who wrote this page"
    copied = good()
    rows += [(1000 + i, f"{good()}\n{line}") for i in range(6)] + [(1010, copied), (1011, copied + " end"), (1012, f"{good()} {ITEM} {good()}"), (1013, "Yes, " + good())]
    spark.createDataFrame([(1, ITEM), (2, "Yes")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = spark.createDataFrame([*rows, (None, copied)], "doc_id long, text string").withColumn("n_lines", F.lit(7)).withColumn("score", F.lit("mine"))
    found.coalesce(2).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_stages(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    everything = {r.doc_id for r in docs.collect()}
    after = lambda stage: {r.doc_id: r for r in stage(spark, docs, corpus).collect()}

    kept = after(corpus_pipeline.drop_poor_texts)
    poor = {i for i in everything if i is not None and i < 400 and i % 2 == 0}
    assert len(kept.keys() & poor) <= 4 and len((everything - poor) - kept.keys()) <= 4

    kept = after(corpus_pipeline.drop_repeated_lines)
    assert kept.keys() == everything
    assert [i for i in range(1000, 1006) if "All rights" in kept[i].text] == [1005]

    assert everything - after(corpus_pipeline.drop_near_copies).keys() == {1011}
    assert everything - after(corpus_pipeline.drop_benchmark_items).keys() == {1012}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, corpus)
        assert found.columns == docs.columns and {(r.n_lines, r.score) for r in found.collect()} == {(7, "mine")}

    tokens = corpus_pipeline.encode(spark, docs, corpus)
    assert "text" not in tokens.columns and tokens.filter("n_tokens > 0").count() == docs.count()


def test_all_stages_in_turn(spark, corpus):
    found = {r.doc_id for r in corpus_pipeline.run(spark, corpus).collect()}
    assert {1005, 1010, 1013, None} <= found and not found & {1011, 1012}


def test_stages_of_an_empty_corpus(spark, corpus):
    none = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, corpus).count() == 0

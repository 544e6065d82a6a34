"""Text-corpus operations against reference SQL, brute force, exact round trips and held-out labels.

All texts with insults, copies, broken markup or odd characters are made up for the tests.
"""

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from demandlens.llm import byte_pairs, contamination, exact_copies, html_text, quality, repeated_lines, repeated_passages, similar_sets, toxicity, warc
from demandlens.llm.common import tokenizer_file

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    """Odd rows: nulls, empty and blank texts, repeats, case and space variants, periodic and very long texts."""
    rnd = random.Random(4)
    word = lambda: f"w{rnd.randrange(400)}"
    passages = [" ".join(word() for _ in range(rnd.randint(36, 70))) for _ in range(6)]
    line = "This LINE is found in many documents and it is long enough"
    texts = [None, None, "", " \t\n", "one", "One", "two words", "é\x85\xa0x", "ga " * 36, "ga " * 34, "ga " * 90, "\n".join([line] * 3)]
    for i in range(120):
        own = " ".join(f"u{i}_{k}" for k in range(rnd.randint(3, 40)))
        texts.append(rnd.choice([own, own + " " + rnd.choice(passages) + " " + own[::-1], own + "\n" + rnd.choice([line, f"  {line.upper()}\t", "short"]) + "\n\n"]))
    base = " ".join(f"b{k}" for k in range(300))
    texts += [base, base.upper(), base.replace("b7 ", "x "), base.replace(" ", "  "), base + " tail", " ".join(passages * 60)]
    return [(i, t) for i, t in enumerate(texts)]


def table(spark, rows, kinds="doc_id long, text string"):
    return spark.createDataFrame(rows, kinds)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def reference(sql, found):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", found)
    return sorted(con.execute(sql).fetchall(), key=repr)


def test_exact_copies(spark, small):
    assert rows(exact_copies.exact_copies(table(spark, small))) == reference(exact_copies.DOCUMENT_COPIES_SQL, small)


def test_repeated_lines(spark, small):
    found = repeated_lines.without_repeated_lines(table(spark, small)).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256))
    assert rows(found) == reference(repeated_lines.DOCUMENT_LINE_COUNTS_SQL, small)


def test_lines_keep_clashing_columns(spark, small):
    docs = table(spark, small).withColumn("masks", F.lit("mine")).withColumn("line", F.lit(7))
    assert {(r.masks, r.line) for r in repeated_lines.without_repeated_lines(docs).collect()} == {("mine", 7)}


def reordered_lists():
    """Made-up lists around a recurring phrase: the same entries between the same ends, in another order each time."""
    rnd, phrase = random.Random(8), " ".join(f"f{k}" for k in range(12))
    lists = []
    for _ in range(150):
        entries = [" ".join(f"e{k}_{j}" for j in range(9)) for k in range(4)]
        rnd.shuffle(entries)
        head, tail = (" ".join(f"{side}{k}" for k in range(36)) for side in "ht")
        lists.append(f" {phrase} ".join([head, *entries, tail]))
    return list(enumerate(lists, 5000))


def test_repeated_passages(spark, small):
    width = 35
    small = small + reordered_lists()
    period = width - repeated_passages.GRAM + 1
    small = small + [(1000 + n, " ".join([f"p{n}_{k}" for k in range(period)] * n)) for n in range(3, 9)]
    words = {i: WORDS.findall(t or "") for i, t in small}
    seen = Counter(tuple(w[k : k + width]) for w in words.values() for k in range(len(w) - width + 1))
    want = []
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - width + 1) if seen[tuple(w[k : k + width])] > 1 for j in range(width)}
        want.append((i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    assert rows(repeated_passages.without_repeated_passages(table(spark, small), width)) == sorted(want, key=repr)


def test_an_archive_of_no_pages_has_no_records(spark, tmp_path):
    assert warc.write_warc(table(spark, [], "page_id long, url string, html string"), str(tmp_path / "none")) == 0
    assert warc.read_warc(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("group", [similar_sets.GROUP, 500])
def test_similar_documents(spark, small, group, monkeypatch):
    monkeypatch.setattr(similar_sets, "GROUP", group)
    sets = {}
    for i, t in small:
        w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if a and i < j and root[i] != root[j] and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    found = similar_sets.similar_documents(table(spark, small), width=4, percent=85)
    assert rows(found.select("doc_id", "n_shingles", "component_id")) == sorted(((i, len(sets[i]), root[i]) for i in sets), key=repr)


def test_token_ids_match_the_library_and_decode(spark, small):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.vocabulary(path).ranks, special_tokens={})
    odd = [(1000, "<|endoftext|>'s \x1c\x85 ١٢³ Ⅷ 日本語 😀\r\n  á"), (1001, "aaaaaaaaaaaaaaaaaaaa"), (1002, "x" * 5000)]
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(table(spark, small + odd), path), path).collect()
    texts = dict(small + odd)
    assert len(found) == len(texts)
    for r in found:
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(texts[r.doc_id] or "")
        assert r.decoded.decode() == (texts[r.doc_id] or "")


def test_archives_round_trip(spark, tmp_path):
    rnd = random.Random(2)
    pages = [(i, None if i % 9 == 0 else f"https://a.example/{i} ü\n", rnd.choice([None, "", "same", "<p>" + str(rnd.random()) * rnd.randint(1, 900)])) for i in range(300)]
    warc.write_warc(table(spark, pages, "page_id long, url string, html string").repartition(3), str(tmp_path / "w"))
    same = defaultdict(list)
    for i, _, page in pages:
        same[page or ""].append(i)
    want = []
    for i, _, page in pages:
        data, owner = (page or "").encode(), max(same[page or ""])
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((str(i), "response", None, len(data), digest, data) if owner == i else (str(i), "revisit", str(owner), len(data), digest, None))
    for split in (500, 1 << 20):
        found = warc.read_warc(spark, str(tmp_path / "w"), split).select("record_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload")
        assert sorted(((*r[:5], r[5] and bytes(r[5]) if r[5] != b"" else b"") for r in found.collect()), key=repr) == sorted(want, key=repr)


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy</div>"
        "<article><h1>Head &amp; more</h1><p>First <b>bold</b>\n  text<p>Second<br>line</p>{}<div class='comments'>Nice!</div></article><footer>&copy; us</footer></body>"
    )
    plain = "<body><div id=menu>Menu</div><div>Site name</div><p>Story {} here</p><div class=footer>end</div></body>"
    pages = [(1, "http://a.example/1", page.format("")), (2, "http://a.example/2", page.format("<ul><li>x</li><li>y</li></ul>")), (3, "http://b.example/1", plain.format(1)), (4, "http://b.example/2", plain.format(2)), (5, None, None), (6, "", "")]
    found = {r.page_id: r.text for r in html_text.main_text(table(spark, pages, "page_id long, url string, html string")).collect()}
    story = "Head & more\nFirst bold text\nSecond line"
    assert found == {1: story, 2: story + "\nx\ny", 3: "Story 1 here", 4: "Story 2 here", 5: "", 6: ""}


def test_main_text_of_hosts_that_mark_some_articles(spark):
    pages = [(i, url, f"<body><{tag}><p>Story {i}</p></{tag}></body>") for i, (url, tag) in enumerate([("http://a.example/", "article"), ("http://a.example/", "div"), (None, "main"), ("odd", "div")] * 2)]
    found = html_text.main_text(table(spark, pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}" for i in range(8)}


def test_texts_of_a_site_are_told_from_rare_ones(spark):
    notice = "This site is run by volunteers and shows the same long notice on top of every page that it has."
    page = "<body><p>{}</p><p>Story {}</p>{}</body>"
    pages = [(i, "http://a.example/", page.format(notice, i, "<blockquote>A quote</blockquote>" if i == 1 else "")) for i in range(4)]
    pages += [(i, "http://copies.example/", "<body><p>Same</p></body>") for i in (4, 5)]
    found = html_text.main_text(table(spark, pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {0: "Story 0", 1: "Story 1\nA quote", 2: "Story 2", 3: "Story 3", 4: "Same", 5: "Same"}


def test_benchmark_items_with_other_values(spark):
    item = "A train leaves the old station with 120 people and drives 35 km to Berlin before 60 of them get off there"
    docs = [
        (1, "Some words first. " + item + " and so on"),
        (2, item.replace("120", "80").replace("35", "50").replace("60", "40").replace("Berlin", "Paris").replace("km", "miles")),
        (3, "Trains are old and stations too, and people get off there"),
        (4, None),
        (5, ""),
    ]
    found = contamination.contaminated(table(spark, docs), table(spark, [(7, item), (8, None), (9, "too short")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7), (2, 7)}


def test_slots_must_be_consistent(spark):
    item = "take 5 red balls and then 5 blue balls and put all 5 into one box"
    docs = [(1, item.replace("5", "8")), (2, "take 1 red balls and then 2 blue balls and put all 3 into one box"), (3, item.replace("5", "8").replace("and put", "and now put"))]
    found = contamination.contaminated(table(spark, docs), table(spark, [(1, item)], "item_id long, text string"), least_share=0.9)
    assert [r.doc_id for r in found.collect()] == [1]
    found = contamination.contaminated(table(spark, docs), table(spark, [(1, item)], "item_id long, text string"), least_share=0.2)
    assert {r.doc_id for r in found.collect()} == {1, 3}
    found = contamination.contaminated(table(spark, docs), table(spark, [(1, item)], "item_id long, text string"))
    assert [r.doc_id for r in found.collect()] == [1]


def test_short_items_and_items_full_of_values(spark):
    short, full = "What is the capital of France?", "Add 12 km 7 kg 30 Paris 45 miles 8 Rome 99 Berlin 3 hours 16 Madrid"
    docs = [(1, f"They asked {short} and left"), (2, f"Now then. {full} and stop"), (3, "What is the size of France?"), (4, full.replace("7", "1").replace("99", "5").replace("45", "6"))]
    found = contamination.contaminated(table(spark, docs), table(spark, [(1, short), (2, full)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 2)}


@pytest.mark.parametrize("job, label, least", [(quality.document_quality, "quality", 0.93), (toxicity.document_toxicity, "toxic", 0.88)])
def test_held_out_labels(spark, sf001, job, label, least):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    found = job(spark, sf001)
    assert found.count() == spark.read.parquet(os.path.join(sf001, "documents.parquet")).count()
    right = found.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right >= least


def test_scores_of_odd_tables(spark):
    docs = table(spark, [(1, None), (2, ""), (2, ""), (None, "x")])
    labels = table(spark, [(1, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for found in (quality.quality_scores(docs, labels), toxicity.toxicity_scores(docs, labels)):
        assert all(0 <= r.score <= 1 for r in found.collect()) and found.count() == 4


def test_empty_tables(spark):
    docs, path = table(spark, []), tokenizer_file("byte_bpe_multi_50k.tiktoken")
    labels = table(spark, [], "doc_id long, quality int, toxic int")
    pages = table(spark, [], "page_id long, url string, html string")
    results = [
        exact_copies.exact_copies(docs), repeated_lines.without_repeated_lines(docs), repeated_passages.without_repeated_passages(docs), similar_sets.similar_documents(docs),
        byte_pairs.encode_texts(docs, path), quality.quality_scores(docs, labels), toxicity.toxicity_scores(docs, labels), html_text.main_text(pages),
        contamination.contaminated(docs, table(spark, [], "item_id long, text string")),
    ]
    assert [df.count() for df in results] == [0] * len(results)

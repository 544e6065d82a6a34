"""Attention lists compared across months and with reader actions, and brand drift, on hand-worked rows."""

import datetime as dt

from demandlens import jobs
from demandlens.operators import attention, drift

LISTED = "portfolio_id string, section string, report_key string, rank int"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_compare_lists_matches_items_and_null(spark):
    before = spark.createDataFrame([("p", "FVA", "a", 1), ("p", "FVA", None, 2)], LISTED)
    now = spark.createDataFrame([("p", "FVA", None, 1), ("p", "errInc", "a", 3)], LISTED)
    assert _rows(attention.compare_lists(before, now)) == sorted([
        ("p", "FVA", "a", 1, None, False), ("p", "FVA", None, 2, 1, True), ("p", "errInc", "a", None, 3, False),
    ], key=repr)


def test_uptake_counts_items_acted_on_in_the_month(spark):
    listed = spark.createDataFrame([("p", "FVA", "a", 1), ("p", "FVA", "b", 2), ("p", "FVA", None, 3), ("q", "errInc", "a", 1)], LISTED)
    # Made-up reader actions: one repeated, one a month late, one in another section, one without an item.
    log = spark.createDataFrame(
        [("FVA", "a", dt.datetime(2024, 7, 1)), ("FVA", "a", dt.datetime(2024, 7, 31, 23, 59)),
         ("FVA", "b", dt.datetime(2024, 8, 1)), ("negBias", "b", dt.datetime(2024, 7, 2)), ("FVA", None, dt.datetime(2024, 7, 2))],
        "section string, catalog_number string, created_at timestamp_ntz",
    )
    assert _rows(attention.attention_uptake(listed, log, "2024-07-01")) == [("p", "FVA", 3, 1, 1 / 3), ("q", "errInc", 1, 0, 0.0)]


def test_brand_drift_compares_with_the_previous_recorded_month(spark):
    jan, mar, apr = dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    few = [("p", jan, "i1", "F", "x"), ("p", jan, "i1", "F", "x"), ("p", jan, "i2", "F", None),
           ("p", mar, "i1", "F", "x"), ("p", mar, "i3", "F", "x")]
    many = [("p", apr, "i1", "x", "x")] + [("p", apr, f"n{i}", f"L{i}", "x") for i in range(9)]
    got = drift.brand_drift(spark.createDataFrame(
        few + many, "portfolio_id string, report_month date, report_key string, level5 string, level6 string"))
    want = [("p", mar, "x", jan, "level6", "level6", 2, 1, 0), ("p", mar, None, jan, "level6", "level6", 0, 0, 1),
            ("p", apr, "x", mar, "level6", "level5", 1, 0, 1)]
    want += [("p", apr, f"L{i}", mar, "level6", "level5", 1, 1, 0) for i in range(9)]
    assert _rows(got) == sorted(want, key=repr)


def test_exchanging_the_months_exchanges_the_ranks(spark, sf0001):
    forth = jobs.report_month_compare(spark, sf0001, "2024-07-01", "2024-06-01")
    back = jobs.report_month_compare(spark, sf0001, "2024-06-01", "2024-07-01")
    rows = _rows(forth)
    assert rows == _rows(back.select("portfolio_id", "section", "report_key", "rank_now", "rank_before", "stays"))
    assert sum(r[1] == "FVA" and r[4] is not None for r in rows) == jobs.negative_fva_items(spark, sf0001).count()

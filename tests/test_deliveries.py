"""Deliveries with changing columns gathered in one store, and usage events that arrive as a stream."""

import datetime as dt

import pytest

from demandlens.sources import delivery_store
from demandlens.streaming import usage


def _rows(df):
    return sorted((tuple(r[c] for c in sorted(df.columns)) for r in df.collect()), key=repr)


def test_columns_are_merged_and_numbers_widened(spark, tmp_path):
    store = str(tmp_path / "s")
    old = spark.createDataFrame([(1, 0.1, "a"), (1, 0.1, "a")], "n int, f float, x string")
    new = spark.createDataFrame([(1 << 40, 0.1, True)], "n bigint, f double, y boolean")
    assert delivery_store.append_delivery(new, store, "2024/02") and delivery_store.append_delivery(old, store, "2024/01")
    assert not delivery_store.append_delivery(old, store, "2024/01")
    short = 0.10000000149011612  # 0.1 in 32 bits
    got = delivery_store.read_deliveries(spark, store)
    assert dict(got.dtypes) == {"n": "bigint", "f": "double", "x": "string", "y": "boolean"}
    assert _rows(got) == sorted([(short, 1, "a", None), (short, 1, "a", None), (0.1, 1 << 40, None, True)], key=repr)
    delivery_store.append_delivery(spark.createDataFrame([("7",)], "n string"), store, "odd")
    with pytest.raises(ValueError, match="column n"):
        delivery_store.read_deliveries(spark, store)


def test_many_small_deliveries_end_in_few_files(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "s")
    for i in range(12):
        kind = "k int, v float" if i < 6 else "k int, v double, w int"
        rows = [(i, 0.5), (i, 0.5)] if i < 6 else [(i, 0.1, i)]
        delivery_store.append_delivery(spark.createDataFrame(rows, kind), store, f"run {i}")
    before = _rows(delivery_store.read_deliveries(spark, store))
    with monkeypatch.context() as m:  # stopped after the merged rows are written, before they count
        m.setattr(delivery_store, "_folder_bytes", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            delivery_store.merge_small_parts(spark, store)
    assert _rows(delivery_store.read_deliveries(spark, store)) == before
    assert delivery_store.merge_small_parts(spark, store) == 12
    merged = delivery_store.read_deliveries(spark, store)
    assert _rows(merged) == before and len(merged.inputFiles()) == 1
    assert delivery_store.merge_small_parts(spark, store) == 0
    assert not delivery_store.append_delivery(spark.createDataFrame([(3, 9.0)], "k int, v float"), store, "run 3")
    assert _rows(delivery_store.read_deliveries(spark, store)) == before


def _events(spark, rows):
    """Made-up usage events: id, type, x and time."""
    return spark.createDataFrame(
        [(i, kind, "item", "t", "FVA", x, at, at) for i, kind, x, at in rows],
        "event_id long, event_type string, catalog_number string, title string, section string, x int, created_at timestamp_ntz, received_at timestamp_ntz")


def test_repeats_count_once_however_late_and_in_batches_that_run_again(spark, tmp_path):
    log, day = str(tmp_path / "log"), dt.datetime(2024, 7, 1, 9)
    first = _events(spark, [(1, "copy", None, day), (1, "copy", None, day), (2, "Click ", 95, day), (3, "click", 10, day)])
    later = _events(spark, [(1, "copy", None, day), (4, "COPY", None, day + dt.timedelta(days=40)), (5, "copy", None, day)])
    assert usage.add_events(first, 0, log) == [dt.date(2024, 7, 1)]
    for _ in range(2):
        assert sorted(usage.add_events(later, 1, log)) == [dt.date(2024, 7, 1), dt.date(2024, 8, 10)]
        assert sorted(r["event_id"] for r in usage.read_streamed_log(spark, log).collect()) == [1, 2, 4, 5]
    assert usage.add_events(first.limit(0), 2, log) == []

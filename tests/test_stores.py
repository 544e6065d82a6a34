"""Stores: exact round trips, partition replacement, idempotent reruns, resumable backfill."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from demandlens import jobs
from demandlens.operators import extract
from demandlens.sources import stores
from demandlens.sources.schemas import DEMAND_COLUMNS, HISTORY_COLUMNS
from demandlens.sources.tables import read_history, read_raw_demand, table_path

CONFORMED_SQL = (
    "SELECT * EXCLUDE (sales_date), CAST(date_trunc('month', sales_date) AS DATE) AS month FROM demand "
    "WHERE dataset IS NOT NULL AND sales_date IS NOT NULL"
)


def _cols(sql, cols):
    return f"SELECT {', '.join(cols)} FROM ({sql})"


def test_conform_matches_sql(spark, odd):
    assert_same(jobs.demand_conform(spark, odd), duck(odd), _cols(CONFORMED_SQL, DEMAND_COLUMNS))


def test_demand_store_round_trip_and_rerun(spark, odd):
    base = tempfile.mkdtemp(prefix="store-", dir=os.environ.get("TMPDIR", "/tmp"))
    raw = read_raw_demand(spark, table_path(odd, "demand"))
    for _ in range(2):
        stores.load_demand(raw, f"{base}/store", f"{base}/quarantine")
        assert_same(stores.read_demand_store(spark, f"{base}/store"), duck(odd), _cols(CONFORMED_SQL, DEMAND_COLUMNS))
    q = spark.read.parquet(f"{base}/quarantine")
    want = duck(odd).execute("SELECT count(*) FROM demand WHERE dataset IS NULL OR sales_date IS NULL").fetchone()[0]
    assert q.count() == want


def test_demand_extract_matches_sql(spark, sf001):
    df = jobs.demand_extract(spark, sf001)
    assert_same(df, duck(sf001), extract.DEMAND_EXTRACT_SQL)


def test_refresh_keeps_old_months_and_replaces_later_ones(spark, sf001):
    base = tempfile.mkdtemp(prefix="refresh-", dir=os.environ.get("TMPDIR", "/tmp"))
    store = f"{base}/store"
    stores.load_demand(read_raw_demand(spark, table_path(sf001, "demand")), store, f"{base}/q")
    fresh = extract.demand_extract(*jobs.read_star(spark, sf001), dataset="implant_sys")
    for _ in range(2):
        stores.refresh_demand(spark, store, fresh, "implant_sys", "2024-07-01")
        got = stores.read_demand_store(spark, store)
        con = duck(sf001)
        old = _cols(CONFORMED_SQL, DEMAND_COLUMNS)
        con.execute(f"CREATE OR REPLACE TEMP VIEW fresh AS {extract.DEMAND_EXTRACT_SQL.replace(chr(39) + 'extract' + chr(39), chr(39) + 'implant_sys' + chr(39))}")
        want = (
            f"SELECT * FROM ({old}) WHERE dataset <> 'implant_sys' OR month <= DATE '2024-05-01' "
            "UNION ALL SELECT * FROM fresh WHERE month > DATE '2024-05-01'"
        )
        assert_same(got, con, want)


def _demand(spark, rows):
    """Made-up demand: dataset, month and actual; all other columns are NULL."""
    named = [{"dataset": d, "month": dt.date.fromisoformat(m), "actual": v} for d, m, v in rows]
    kinds = {f.name: f.dataType.simpleString() for f in stores.DEMAND_STORE}
    return spark.createDataFrame(
        [tuple(r.get(c) for c in DEMAND_COLUMNS) for r in named], ", ".join(f"{c} {kinds[c]}" for c in DEMAND_COLUMNS)
    )


def _months(spark, store):
    return sorted((str(r["month"]), r["actual"]) for r in stores.read_demand_store(spark, store).collect())


def test_refresh_empties_stored_months_of_any_later_year(spark, tmp_path):
    store = str(tmp_path / "s")
    stores.write_demand_rows(_demand(spark, [("d", "2024-05-01", 1.0), ("d", "2024-06-01", 2.0), ("d", "2026-02-01", 3.0)]), store)
    stores.refresh_demand(spark, store, _demand(spark, [("d", "2024-05-01", 9.0), ("d", "2024-06-01", 8.0)]), "d", "2024-07-01")
    assert _months(spark, store) == [("2024-05-01", 1.0), ("2024-06-01", 8.0)]


def test_a_first_load_that_stopped_is_repeated_in_full(spark, tmp_path, monkeypatch):
    store, rows = str(tmp_path / "s"), [("d", "2024-01-01", 1.0), ("d", "2024-06-01", 2.0)]
    write = stores.write_demand_rows

    def stop_early(_, path):
        write(_demand(spark, rows[1:]), path)
        raise RuntimeError("stopped")

    monkeypatch.setattr(stores, "write_demand_rows", stop_early)
    with pytest.raises(RuntimeError):
        stores.refresh_demand(spark, store, _demand(spark, rows), "d", "2024-07-01")
    monkeypatch.setattr(stores, "write_demand_rows", write)
    stores.refresh_demand(spark, store, _demand(spark, rows), "d", "2024-07-01")
    assert _months(spark, store) == [("2024-01-01", 1.0), ("2024-06-01", 2.0)]


def test_history_upsert_replaces_only_run_slices(spark, sf001):
    got = jobs.history_upsert(spark, sf001).drop("written_at")
    con = duck(sf001)
    panel = jobs.scored_panel(spark, sf001).filter("month = DATE'2024-06-01'").select(
        *[c for c in HISTORY_COLUMNS if c != "written_at"]
    )
    new_keys = sorted(((r[0], r[2]) for r in panel.collect()), key=repr)
    keep = con.execute(
        "SELECT " + ", ".join(c for c in HISTORY_COLUMNS if c != "written_at") + " FROM metric_history "
        "WHERE NOT (month = DATE '2024-06-01' AND portfolio_id IN (SELECT portfolio_id FROM portfolios))"
    ).fetchall()
    assert got.count() == len(keep) + len(new_keys)
    fresh = sorted(((r[0], r[2]) for r in got.filter("month = DATE'2024-06-01'").collect()), key=repr)
    assert fresh == new_keys


def test_history_backfill_resumes_and_is_idempotent(spark, sf0001):
    store = tempfile.mkdtemp(prefix="backfill-", dir=os.environ.get("TMPDIR", "/tmp")) + "/h"
    stores.import_history(read_history(spark, table_path(sf0001, "metric_history")), store)
    # Stop after two months, then resume; then run the whole range again.
    jobs.history_backfill(spark, sf0001, "2023-07-01", "2023-08-01", store=store, run="a")
    first = jobs.history_backfill(spark, sf0001, "2023-07-01", "2023-10-01", store=store, run="a").drop("written_at")
    rows1 = sorted(map(tuple, first.collect()), key=repr)
    fresh = tempfile.mkdtemp(prefix="backfill-", dir=os.environ.get("TMPDIR", "/tmp")) + "/h"
    stores.import_history(read_history(spark, table_path(sf0001, "metric_history")), fresh)
    whole = jobs.history_backfill(spark, sf0001, "2023-07-01", "2023-10-01", store=fresh).drop("written_at")
    assert rows1 == sorted(map(tuple, whole.collect()), key=repr)
    months = {r[0] for r in first.select("month").distinct().collect()}
    assert dt.date(2023, 9, 1) in months


def test_usage_log_ingest_adds_no_event_twice(spark, odd):
    from demandlens.operators import usage
    from demandlens.sources.tables import read_usage_events

    log = tempfile.mkdtemp(prefix="log-", dir=os.environ.get("TMPDIR", "/tmp")) + "/log"
    events = usage.usage_events_kept(read_usage_events(spark, table_path(odd, "usage_events")))
    stores.append_usage_log(spark, events, log)
    stores.append_usage_log(spark, events, log)
    assert_same(stores.read_usage_log(spark, log), duck(odd), usage.USAGE_LOG_INGEST_SQL)

"""Months and days are wall-clock times: the session's time zone must not move rows between them."""

import datetime as dt

import pytest

from demandlens.operators.attention import attention_uptake
from demandlens.operators.extract import in_months
from demandlens.sources import schemas as S
from demandlens.sources.tables import read_demand


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_month_bounds_keep_the_last_hours_of_a_month(new_york, tmp_path):
    times = [dt.datetime(2024, 6, 30, 22), dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1), dt.datetime(2024, 5, 31, 23)]
    rows = new_york.createDataFrame([(t, "d") for t in times], "sales_date timestamp_ntz, dataset string")
    rows.write.parquet(str(tmp_path / "demand"))
    got = read_demand(new_york, str(tmp_path / "demand"), before="2024-07-01").select("month").collect()
    assert sorted(r[0] for r in got) == [dt.date(2024, 5, 1), dt.date(2024, 6, 1), dt.date(2024, 6, 1)]
    facts = new_york.createDataFrame([(t,) for t in times], "sales_date timestamp_ntz")
    assert sorted(r[0] for r in in_months(facts, "2024-06-01", "2024-06-01").collect()) == [times[1], times[0]]
    assert S.DEMAND_RAW["sales_date"].dataType.simpleString() == "timestamp_ntz"


def test_uptake_counts_the_whole_report_month(new_york):
    listed = new_york.createDataFrame([("p", "FVA", k) for k in "abc"], "portfolio_id string, section string, report_key string")
    times = {"a": dt.datetime(2024, 7, 31, 23), "b": dt.datetime(2024, 6, 30, 23), "c": dt.datetime(2024, 7, 1)}
    log = new_york.createDataFrame([("FVA", k, t) for k, t in times.items()], "section string, catalog_number string, created_at timestamp_ntz")
    assert [tuple(r) for r in attention_uptake(listed, log, "2024-07-01").collect()] == [("p", "FVA", 3, 2, 2 / 3)]

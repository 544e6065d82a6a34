"""The monthly refresh against reference SQL, a full rebuild, a rerun and a run that was stopped."""

import datetime as dt

import pytest

from compare import assert_same, duck, rows_of_spark
from demandlens import jobs
from demandlens.operators import rollup
from demandlens.plans import refresh
from demandlens.sources import rollup_store, stores
from demandlens.sources.tables import read_portfolios, read_raw_demand, read_star, table_path


def _rounded(df):
    return sorted((tuple(round(v, 3) + 0.0 if isinstance(v, float) else v for v in r) for r in rows_of_spark(df)), key=repr)


def test_refresh_stopped_midway_equals_a_rebuild(spark, odd, tmp_path, monkeypatch):
    demand, store, run = (str(tmp_path / n) for n in ("demand", "rollup", "run"))
    portfolios, star = read_portfolios(spark, table_path(odd, "portfolios")), read_star(spark, odd)
    stores.load_demand(read_raw_demand(spark, table_path(odd, "demand")), demand, str(tmp_path / "q"))
    refresh.build_rollup(spark, demand, store, portfolios)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(rollup_store, "update_rollup", stop)
        with pytest.raises(RuntimeError):
            refresh.monthly_refresh(spark, demand, store, star, portfolios, "2024-07-01", run)
    assert rollup_store.open_months(spark, store)
    found = refresh.monthly_refresh(spark, demand, store, star, portfolios, "2024-07-01", run)
    assert_same(found, duck(odd), refresh.MONTHLY_REFRESH_SQL)

    rebuilt = rollup.rollup_sums(rollup.scoped_item_sums(stores.read_demand_store(spark, demand), portfolios))
    assert _rounded(rollup_store.read_item_rollup(spark, store)) == _rounded(rebuilt.select(*rollup_store.read_item_rollup(spark, store).columns))

    # Nothing is left to do: no demand partition differs, and no month is written again.
    read = []
    monkeypatch.setattr(rollup_store, "scoped_item_sums", lambda *a: read.append(a))
    refresh.monthly_refresh(spark, demand, store, star, portfolios, "2024-07-01", str(tmp_path / "again"))
    assert not read


def test_one_changed_month_reads_one_month(spark, odd, tmp_path):
    demand, store = str(tmp_path / "demand"), str(tmp_path / "rollup")
    portfolios = read_portfolios(spark, table_path(odd, "portfolios"))
    stores.load_demand(read_raw_demand(spark, table_path(odd, "demand")), demand, str(tmp_path / "q"))
    refresh.build_rollup(spark, demand, store, portfolios)
    month = dt.date(2024, 6, 1)
    rows = stores.read_demand_store(spark, demand).filter(f"month = date'{month}'")
    assert "PartitionFilters: [isnotnull(month" in rows._jdf.queryExecution().toString().replace("\n", " ")
    doubled = spark.createDataFrame(rows.collect(), rows.schema)
    stores.write_demand_rows(doubled.withColumn("actual", doubled["actual"] * 2), demand)
    rollup_store.mark_months(spark, store, [month], "open")
    assert month in rollup_store.update_rollup(spark, demand, store, portfolios)
    rebuilt = rollup.rollup_sums(rollup.scoped_item_sums(stores.read_demand_store(spark, demand), portfolios))
    got = rollup_store.read_item_rollup(spark, store)
    assert _rounded(got) == _rounded(rebuilt.select(*got.columns))


def test_the_job_matches_reference_sql(spark, sf0001):
    assert_same(jobs.monthly_refresh_run(spark, sf0001), duck(sf0001), refresh.MONTHLY_REFRESH_SQL)

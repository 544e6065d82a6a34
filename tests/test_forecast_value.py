"""Jobs on the worth of forecasts, definition entries, planner lists and item reach against reference SQL and their own laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from demandlens import jobs
from demandlens.operators import forecast_value, quality
from demandlens.operators.common import ranked_overall
from demandlens.operators.miss_risk import miss_risk
from demandlens.sources import reach_store
from demandlens.sources.tables import read_demand, table_path

CASES = {
    "override_effect": forecast_value.OVERRIDE_EFFECT_SQL,
    "recommended_forecast": forecast_value.RECOMMENDED_FORECAST_SQL,
    "error_cost": forecast_value.ERROR_COST_SQL,
    "naive_benchmark": forecast_value.NAIVE_BENCHMARK_SQL,
    "portfolio_entry_check": quality.PORTFOLIO_ENTRY_CHECK_SQL,
}


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), CASES[name])


def test_planner_worklist_holds_every_listing_once(spark, odd):
    rows = jobs.planner_worklist(spark, odd).collect()
    owners = dict(duck(odd).execute("SELECT portfolio_id, nullif(planner, '') FROM portfolios").fetchall())
    assert len({(r["planner"], r["report_level"], r["report_key"]) for r in rows}) == len(rows) > 0
    for r in rows:
        assert {owners[p] for p in r["portfolios"]} == {r["planner"]}
        assert max(len(r["portfolios"]), len(r["sections"])) <= r["listings"] <= len(r["portfolios"]) * len(r["sections"])
        assert r["acted_at"] is None or r["acted_at"].strftime("%Y-%m") == "2024-07"


def test_item_reach_is_close_and_a_month_is_replaced_alone(spark, odd, tmp_path):
    store, demand = str(tmp_path / "sketches"), read_demand(spark, table_path(odd, "demand"))
    reach_store.write_item_sketches(demand, store)
    reach_store.write_item_sketches(demand.filter("month = date'2023-05-01'"), store)
    got = {tuple(r)[:3]: r[3] for r in reach_store.item_reach(spark, store).collect()}
    want = {tuple(r)[:3]: r[3] for r in duck(odd).execute(reach_store.ITEM_REACH_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in want.items())


def test_reach_of_many_items(spark, tmp_path):
    ids = spark.range(60_000).select(F.lit("d").alias("dataset"), F.col("id").cast("string").alias("catalog_number"), F.lit(1.0).alias("actual"),
                                     F.when(F.col("id") % 2 == 0, F.lit(dt.date(2024, 1, 1))).otherwise(F.lit(dt.date(2023, 11, 1))).alias("month"))
    reach_store.write_item_sketches(ids.union(ids), str(tmp_path / "s"))
    got = {(r["month"].month, r["span"]): r["items"] for r in reach_store.item_reach(spark, str(tmp_path / "s"), spans=(1, 3)).collect()}
    want = {(1, 1): 30_000, (1, 3): 60_000, (11, 1): 30_000, (11, 3): 30_000}
    assert got.keys() == want.keys() and all(abs(got[k] - n) < 0.05 * n for k, n in want.items())


def test_risk_ranks_missed_months_higher_and_ignores_what_comes_later(spark, sf001):
    demand = read_demand(spark, table_path(sf001, "demand"))
    rows = miss_risk(demand).collect()
    missed = [r["risk"] for r in rows if r["missed"]]
    others = [r["risk"] for r in rows if r["missed"] is False]
    right = sum((a > b) + (a == b) / 2 for a in missed for b in others)
    assert len(missed) >= 30 and right >= 0.7 * len(missed) * len(others)
    later = F.col("month") > F.lit("2024-03-01").cast("date")
    changed = demand.withColumn("actual", F.when(later, F.lit(7.0)).otherwise(F.col("actual")))
    risks = {tuple(r)[:3]: round(r["risk"], 9) for r in rows}
    assert {tuple(r)[:3]: round(r["risk"], 9) for r in miss_risk(changed).collect()} == risks
    assert miss_risk(demand.limit(0)).count() == 0


def test_overall_rank_equals_a_sort_and_uses_many_tasks(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("v")).repartition(7)
    got = ranked_overall(rows, [F.col("v").desc(), F.col("k").asc()])
    want = sorted((tuple(r) for r in rows.collect()), key=lambda r: (-r[1], r[0]))
    assert [(r["k"], r["v"]) for r in sorted(got.collect(), key=lambda r: r["rank"])] == want
    assert sorted(r["rank"] for r in got.collect()) == list(range(1, 5001))
    assert ranked_overall(rows.limit(0), [F.col("k").asc()]).count() == 0

"""Demand-level trends, data-quality checks, history and usage analytics against reference SQL."""

import datetime as dt
import math
import re

import pytest

from compare import assert_same, duck
from demandlens import jobs
from demandlens.operators import accuracy, drift, extract, history, quality, usage
from demandlens.sources import schemas

CASES = [
    ("dataset_accuracy_trend", accuracy.DATASET_ACCURACY_TREND_SQL),
    ("forecast_lag_accuracy", accuracy.FORECAST_LAG_ACCURACY_SQL),
    ("location_accuracy", accuracy.LOCATION_ACCURACY_SQL),
    ("hierarchy_accuracy_rollup", accuracy.HIERARCHY_ACCURACY_ROLLUP_SQL),
    ("fact_orphan_check", quality.FACT_ORPHAN_CHECK_SQL),
    ("item_path_conflicts", quality.ITEM_PATH_CONFLICTS_SQL),
    ("demand_duplicate_check", quality.DEMAND_DUPLICATE_CHECK_SQL),
    ("portfolio_validate", quality.PORTFOLIO_VALIDATE_SQL),
    ("portfolio_coverage", quality.PORTFOLIO_COVERAGE_SQL),
    ("portfolio_overlap", quality.PORTFOLIO_OVERLAP_SQL),
    ("uncovered_demand", quality.UNCOVERED_DEMAND_SQL),
    ("demand_restatement_check", quality.DEMAND_RESTATEMENT_CHECK_SQL),
    ("portfolio_brand_drift", drift.PORTFOLIO_BRAND_DRIFT_SQL),
    ("history_accuracy_trend", history.HISTORY_ACCURACY_TREND_SQL),
    ("history_segment_migration", history.HISTORY_SEGMENT_MIGRATION_SQL),
    ("usage_section_counts", usage.USAGE_SECTION_COUNTS_SQL),
    ("usage_item_engagement", usage.USAGE_ITEM_ENGAGEMENT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, where, name, sql):
    tables = request.getfixturevalue(where)
    df = getattr(jobs, name)(spark, tables)
    assert_same(df, duck(tables), sql)


def test_history_latest_keeps_the_latest_row(spark, odd):
    got = jobs.history_latest(spark, odd)
    con = duck(odd)
    want = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT portfolio_id, month, report_key FROM metric_history)"
    ).fetchone()[0]
    assert got.count() == want
    latest = {
        (r[0], r[1], r[2]): r[3]
        for r in con.execute(
            "SELECT portfolio_id, month, report_key, max(written_at) FROM metric_history GROUP BY ALL"
        ).fetchall()
    }
    for r in got.select("portfolio_id", "month", "report_key", "written_at").collect():
        assert latest[(r[0], r[1], r[2])] == r[3]


def test_distinct_items_estimate_is_within_bounds(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in jobs.dataset_distinct_items_approx(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT dataset, CAST(date_trunc('month', sales_date) AS DATE), count(DISTINCT catalog_number) FROM demand "
        "WHERE dataset IS NOT NULL AND sales_date IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    for ds, m, n in exact:
        est = got[(ds, m)]
        assert abs(est - n) <= (1 if n < 20 else 0.05 * n)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_heavy_items_match_exact_shares(spark, request, where):
    tables = request.getfixturevalue(where)
    got = {(r[0], r[1]): r[2] for r in jobs.heavy_items_approx(spark, tables).collect()}
    exact = duck(tables).execute(
        "WITH v AS (SELECT dataset, catalog_number, sum(abs(actual)) AS vol FROM demand WHERE dataset IS NOT NULL "
        "AND sales_date IS NOT NULL AND actual IS NOT NULL GROUP BY ALL), t AS (SELECT dataset, sum(vol) AS tot "
        "FROM v GROUP BY dataset) SELECT v.dataset, v.catalog_number, vol / tot FROM v JOIN t USING (dataset) "
        "WHERE tot > 0"
    ).fetchall()
    for ds, item, share in exact:
        if share >= 0.01:
            assert (ds, item) in got and abs(got[(ds, item)] - share) <= 0.001
        if share < 0.009:
            assert (ds, item) not in got


def test_accuracy_quantiles_are_within_rank_tolerance(spark, sf001):
    panel = jobs.scored_panel(spark, sf001)
    values = {}
    for r in panel.filter("month = DATE'2024-06-01' AND df_acc IS NOT NULL").select("portfolio_id", "df_acc").collect():
        values.setdefault(r[0], []).append(r[1])
    rows = jobs.portfolio_accuracy_quantiles(spark, sf001).collect()
    assert rows
    for pid, q, n, v in rows:
        xs = sorted(values[pid])
        assert n == len(xs)
        ranks = [i + 1 for i, x in enumerate(xs) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_segment_summary_shares_add_up(spark, sf001):
    rows = jobs.segment_summary(spark, sf001).collect()
    by_pid = {}
    for r in rows:
        by_pid.setdefault(r["portfolio_id"], []).append(r)
    for pid, rs in by_pid.items():
        assert math.isclose(sum(r["item_share"] for r in rs), 1.0)
        shares = [r["volume_share"] for r in rs if r["volume_share"] is not None]
        if shares and all(math.isfinite(s) for s in shares):
            assert math.isclose(sum(shares), 1.0, rel_tol=1e-9)


def broadcast_parts(plan):
    """The text of each part of an explained plan that is broadcast."""
    lines = plan.splitlines()
    depths = [re.match(r"[\s:]*", line).end() for line in lines]
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((j for j in range(i + 1, len(lines)) if depths[j] <= depths[i]), len(lines))
            yield "\n".join(lines[i:end])


def test_uncovered_demand_broadcasts_only_report_definitions(spark, tmp_path, capsys):
    def demand(item, franchise, sector, country, actual):
        row = dict.fromkeys(schemas.DEMAND_RAW.names) | {"dataset": "d", "sales_date": dt.datetime(2024, 6, 1)}
        row |= {"catalog_number": item, "franchise": franchise, "sector": sector, "country": country, "actual": actual}
        return tuple(row.values())

    rows = [
        demand("both", "F", "S", "X", 1.0), demand("both", "F", "S", "X", 1.0), demand("franchise", "F", "T", "X", 2.0),
        demand("elsewhere", "F", "S", "Y", 4.0), demand("elsewhere", "F", "S", "Y", None), demand("none", "F", "T", None, 8.0),
        demand("none", None, None, "X", 16.0), demand(None, "F", None, "Y", 32.0),
    ]
    spark.createDataFrame(rows, schemas.DEMAND_RAW).write.parquet(f"{tmp_path}/demand.parquet")
    portfolios = [("P", "d", "country", "X", "franchise", "F,G", 0, None, None, None), ("Q", "d", "country", "X,Z", "sector", "S", 0, None, None, None)]
    spark.createDataFrame(portfolios, schemas.PORTFOLIOS).write.parquet(f"{tmp_path}/portfolios.parquet")

    found = jobs.uncovered_demand(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {("d", "F", "Y", 3, 3, 1, 36.0), ("d", "F", None, 1, 1, 1, 8.0), ("d", None, "X", 1, 1, 1, 16.0)}
    found.explain()
    parts = list(broadcast_parts(capsys.readouterr().out))
    assert parts and not any("catalog_number" in part for part in parts)

"""Portfolio summaries and report datasets against reference SQL and their own invariants."""

import pytest

from compare import assert_same, duck
from demandlens import jobs
from demandlens.operators import accuracy
from demandlens.plans import report

CASES = [
    ("portfolio_accuracy_summary", accuracy.PORTFOLIO_ACCURACY_SUMMARY_SQL),
    ("segment_summary", accuracy.SEGMENT_SUMMARY_SQL),
    ("trend_series", report.TREND_SERIES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), sql)


def test_mail_fields(spark, odd):
    cols = ["portfolio_id", "mail_to", "mail_cc", "period", "subject", "report_name"]
    assert_same(jobs.mail_outbox(spark, odd), duck(odd), report.MAIL_OUTBOX_SQL, columns=cols)


def test_mail_attaches_every_chart(spark, sf001):
    """Each chart column holds the rows of the query of that name; a portfolio without any has an empty list."""
    out = {r["portfolio_id"]: r for r in jobs.mail_outbox(spark, sf001).collect()}
    assert len(out) == duck(sf001).execute("SELECT count(*) FROM portfolios").fetchone()[0]
    for name in report.CHART_TABLES:
        rows = {}
        for r in getattr(jobs, name)(spark, sf001).collect():
            rows.setdefault(r["portfolio_id"], []).append(tuple(v for c, v in r.asDict().items() if c != "portfolio_id"))
        assert {p: sorted(map(tuple, r[name]), key=repr) for p, r in out.items()} == {p: sorted(rows.get(p, []), key=repr) for p in out}


def test_growth_tree_nests_by_brand(spark, sf001):
    shifts = {(r[0], r[2], r[3]): (r[4], r[5]) for r in jobs.growth_shifts(spark, sf001).collect()}
    tree = jobs.growth_tree(spark, sf001).collect()
    assert sum(len(r["volume"]) for r in tree) == len(shifts)
    for r in tree:
        years = [e["year"] for e in r["growth"]]
        assert years == sorted(years)
        for g, v in zip(r["growth"], r["volume"]):
            assert shifts[(r["portfolio_id"], r["brand"], g["year"])] == (v["value"], g["value"])


def test_report_payload_has_one_document_per_portfolio(spark, sf001):
    docs = jobs.report_payload(spark, sf001)
    assert docs.count() == docs.select("portfolio_id").distinct().count()
    assert {"growth", "FVA", "negBias", "posBias", "errInc", "errCont", "fidelity", "trend", "columns"} <= set(docs.columns)


def test_insight_run_covers_every_table(spark, sf001):
    run = jobs.portfolio_insights_run(spark, sf001)
    names = {r[0] for r in run.select("insight").distinct().collect()}
    assert len(names) == 12
    n_fva = jobs.negative_fva_items(spark, sf001).count()
    assert run.filter("insight = 'negative_fva_items'").count() == n_fva

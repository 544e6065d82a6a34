"""The monthly review: one account per portfolio, repeatable files, untouched slices of unusable portfolios."""

from pyspark.sql import functions as F

from demandlens import jobs
from demandlens.plans.review import monthly_review
from demandlens.sources import stores
from demandlens.sources.tables import read_history, read_raw_demand, table_path


def _rows(df):
    return sorted((repr(tuple(r)) for r in df.collect()))


def test_review_accounts_for_every_portfolio_and_repeats(spark, sf0001, tmp_path):
    out, history = str(tmp_path / "out"), str(tmp_path / "history")
    stores.import_history(read_history(spark, table_path(sf0001, "metric_history")), history)
    a = jobs.analysis(spark, sf0001)
    raw = read_raw_demand(spark, table_path(sf0001, "demand"))
    account = monthly_review(spark, a, raw, out, history)
    checked = {r["portfolio_id"]: r["problems"] for r in jobs.portfolio_validate(spark, sf0001).collect()}
    rows = account.collect()
    assert {r["portfolio_id"]: r["problems"] for r in rows} == checked
    usable = {p for p, problems in checked.items() if not problems}
    assert 0 < len(usable) < len(checked)
    assert all(sum(r[2:]) == 0 for r in rows if r["problems"])
    fva = {r[0]: r[1] for r in jobs.negative_fva_items(spark, sf0001).groupBy("portfolio_id").count().collect()}
    assert {r["portfolio_id"]: r["fva"] for r in rows if r["fva"]} == {p: n for p, n in fva.items() if p in usable}

    def stored():
        kept = stores.read_history_store(spark, history).drop("written_at")
        return [_rows(spark.read.json(f"{out}/{kind}")) for kind in ("reports", "mail")] + [_rows(kept)]

    first = stored()
    for kind in ("reports", "mail"):
        docs = spark.read.json(f"{out}/{kind}")
        assert {r[0] for r in docs.select("portfolio_id").collect()} == usable and docs.count() == len(usable)
    assert _rows(monthly_review(spark, a, raw, out, history)) == _rows(account) and stored() == first
    slices = lambda df: _rows(df.filter(F.col("month") == "2024-06-01").filter(~F.col("portfolio_id").isin(*usable)).drop("written_at"))
    assert slices(stores.read_history_store(spark, history)) == slices(
        read_history(spark, table_path(sf0001, "metric_history")))


def test_written_documents_read_back_equal(spark, sf0001):
    back = jobs.report_write(spark, sf0001)
    built = jobs.report_payload(spark, sf0001)
    assert back.schema.simpleString() == built.schema.simpleString() and {"brand_level", "report_level"} <= set(back.columns)
    assert _rows(back) == _rows(built)

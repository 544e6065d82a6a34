"""What plans must keep to at any scale: which files they read, and sums before copies."""

import pytest

from compare import rows_of_spark
from demandlens import jobs
from demandlens.operators import rollup
from demandlens.plans.analysis import PortfolioAnalysis
from demandlens.sources import stores


@pytest.mark.parametrize("job", [jobs.report_payload, jobs.error_increase_items, jobs.scored_panel, jobs.growth_shifts, jobs.brand_scorecard])
def test_portfolio_results_do_not_scan_demand_again(spark, sf0001, job):
    files = job(spark, sf0001).inputFiles()
    assert files and not [f for f in files if "/demand.parquet" in f]


def _rounded(df):
    return sorted((tuple(round(v, 4) + 0.0 if isinstance(v, float) else v for v in r) for r in rows_of_spark(df)), key=repr)


@pytest.mark.parametrize("pairs", [(), (("Germany", "Trauma"),)])
def test_sums_before_scope_equal_sums_of_scoped_rows(spark, odd, pairs):
    a = PortfolioAnalysis.from_tables(spark, odd)
    assert _rounded(rollup.scoped_item_sums(a.demand, a.portfolios, pairs)) == _rounded(rollup.item_sums(a.scoped, pairs))


def test_portfolios_of_one_dataset_read_only_its_partitions(spark, odd, tmp_path):
    """The files of the other datasets are made unreadable, so opening any of them fails."""
    a, store = PortfolioAnalysis.from_tables(spark, odd), tmp_path / "demand"
    stores.write_demand_rows(a.demand, str(store))
    name = a.portfolios.filter("dataset is not null").first()["dataset"]
    others = [f for f in store.glob("dataset=*/month=*/*.parquet") if f"dataset={name}/" not in f.as_posix()]
    assert others
    for f in others:
        f.with_name(f".{f.name}.crc").write_bytes(b"")
        f.write_text("made unreadable for the test")
    own = a.portfolios.filter(a.portfolios["dataset"] == name)
    got = PortfolioAnalysis.from_store(spark, str(store), own)
    assert _rounded(got.item_sums) == _rounded(rollup.item_sums(PortfolioAnalysis(a.demand, own).scoped))
    with pytest.raises(Exception, match="(?i)parquet|checksum|crc"):
        stores.read_demand_store(spark, str(store)).agg({"actual": "sum"}).collect()

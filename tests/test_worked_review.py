"""One small review whose every number was worked out by hand, from the demand rows to the attention lists."""

import datetime as dt
import math

import pytest

from demandlens import jobs
from demandlens.sources import schemas

#: Orders, final forecast and statistical forecast of April, May and June 2024, by item and brand.
CELLS = {
    ("A", "B1"): [(100, 120, 105), (100, 110, 95), (100, 150, 100)],
    ("B", "B1"): [(200, 180, 150), (200, 190, 160), (200, 170, 140)],
    ("C", "B2"): [(0, 0, 0), (0, 10, 0), (0, 20, 0)],
    ("D", "B2"): [(10, 10, 10), None, (60, 0, 30)],
}
MEASURES = ["orders_share", "df_err_share", "err_ratio", "df_acc_3m", "stat_acc_3m", "fva_3m", "df_bias_3m", "df_err_inc"]
JUNE = {
    "A": [30 / 97, 8 / 23, 1.124638, 0.733333, 0.966667, -0.233333, -0.266667, 40],
    "B": [60 / 97, 6 / 23, 0.421739, 0.9, 0.75, 0.15, 0.1, 20],
    "C": [0, 3 / 23, math.inf, 0, None, None, -math.inf, 10],
    "D": [7 / 97, 6 / 23, 3.614907, 0.142857, 0.571429, -0.428571, 0.857143, 60],
}
SEGMENTS = {"A": "X", "B": "X", "C": "Z", "D": "Z"}


@pytest.fixture(scope="module")
def review(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("review"))
    rows = []
    for (item, brand), months in CELLS.items():
        for month, cell in enumerate(months, 4):
            if cell:
                row = {name: "all" for name in schemas.DEMAND_DESCRIPTIVE} | {name: 0.0 for name in schemas.DEMAND_MEASURES}
                row |= dict(zip(("actual", "df_l2", "stat_l2"), map(float, cell), strict=True))
                row |= {"catalog_number": item, "level7": item, "level5": brand, "level6": brand, "sales_date": dt.datetime(2024, month, 1), "uom": 1.0}
                rows.append(tuple(row[f.name] for f in schemas.DEMAND_RAW))
    spark.createDataFrame(rows, schemas.DEMAND_RAW).write.parquet(f"{folder}/demand.parquet")
    columns = "portfolio_id string, dataset string, location_level string, location_values string, product_level string, product_values string, convert_uom int, report_level string, planner string, modeller string"
    spark.createDataFrame([("P", "all", "country", "all", "franchise", "all", 0, "catalog_number", None, None)], columns).write.parquet(f"{folder}/portfolios.parquet")
    return folder


def test_item_measures(spark, review):
    found = {r.report_key: r for r in jobs.scored_panel(spark, review).filter("month = '2024-06-01'").collect()}
    assert {item: r.segment for item, r in found.items()} == SEGMENTS
    for item, want in JUNE.items():
        assert [found[item][name] for name in MEASURES] == [None if x is None else pytest.approx(x, abs=1e-6) for x in want], item


@pytest.mark.parametrize(
    "job, items",
    [
        (jobs.negative_fva_items, "AD"),
        (jobs.negative_bias_items, "AC"),
        (jobs.positive_bias_items, "BD"),
        (jobs.error_increase_items, "DAB"),
        (jobs.error_contributors, "ADC"),
    ],
)
def test_item_lists(spark, review, job, items):
    found = job(spark, review).select("rank", "report_key").distinct().collect()
    assert [r.report_key for r in sorted(found)] == list(items)


@pytest.mark.parametrize(
    "job, want",
    [
        (jobs.negative_fva_brands, {"B1": -0.066667, "B2": -0.833333}),
        (jobs.negative_bias_brands, {}),
        (jobs.positive_bias_brands, {"B2": 0.666667}),
    ],
)
def test_brand_lists(spark, review, job, want):
    found = job(spark, review)
    measure = next(name for name in found.columns if name in ("fva", "df_bias", "bias"))
    assert {r.brand: r[measure] for r in found.collect()} == {brand: pytest.approx(x, abs=1e-6) for brand, x in want.items()}


def test_brands_with_more_error_than_orders(spark, review):
    assert {r.brand for r in jobs.error_heavy_brands(spark, review).collect()} == {"B2"}


def test_a_review_without_definitions_is_empty(spark, review, tmp_path):
    spark.read.parquet(f"{review}/demand.parquet").write.parquet(f"{tmp_path}/demand.parquet")
    spark.read.parquet(f"{review}/portfolios.parquet").limit(0).write.parquet(f"{tmp_path}/portfolios.parquet")
    assert jobs.item_rollup(spark, str(tmp_path)).count() == 0

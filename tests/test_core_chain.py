"""Core portfolio chain: each job against its reference SQL at sf0.01."""

import pytest

from compare import assert_same, duck
from demandlens import jobs
from demandlens.operators import brands, insights, metrics, rollup, scope

CASES = [
    ("portfolio_load", scope.PORTFOLIO_LOAD_SQL),
    ("portfolio_scope", scope.PORTFOLIO_SCOPE_SQL),
    ("brand_level_choice", scope.BRAND_LEVEL_CHOICE_SQL),
    ("item_rollup", rollup.ITEM_ROLLUP_SQL),
    ("top_items", rollup.TOP_ITEMS_SQL),
    ("history_depth", rollup.HISTORY_DEPTH_SQL),
    ("item_month_pivot", rollup.ITEM_MONTH_PIVOT_SQL),
    ("forecast_errors", metrics.FORECAST_ERRORS_SQL),
    ("xyz_segments", metrics.XYZ_SEGMENTS_SQL),
    ("error_deltas", metrics.ERROR_DELTAS_SQL),
    ("trailing_kpis", metrics.TRAILING_KPIS_SQL),
    ("scored_panel", metrics.SCORED_PANEL_SQL),
    ("fidelity_scores", metrics.FIDELITY_SCORES_SQL),
    ("brand_growth", brands.BRAND_GROWTH_SQL),
    ("brand_accuracy", brands.BRAND_ACCURACY_SQL),
    ("brand_scorecard", brands.BRAND_SCORECARD_SQL),
    ("brand_contribution", brands.BRAND_CONTRIBUTION_SQL),
    ("negative_fva_items", insights.NEGATIVE_FVA_ITEMS_SQL),
    ("negative_bias_items", insights.NEGATIVE_BIAS_ITEMS_SQL),
    ("positive_bias_items", insights.POSITIVE_BIAS_ITEMS_SQL),
    ("error_increase_items", insights.ERROR_INCREASE_ITEMS_SQL),
    ("error_contributors", insights.ERROR_CONTRIBUTORS_SQL),
    ("fidelity_items", insights.FIDELITY_ITEMS_SQL),
    ("growth_shifts", insights.GROWTH_SHIFTS_SQL),
    ("growth_brands", insights.GROWTH_BRANDS_SQL),
    ("negative_fva_brands", insights.NEGATIVE_FVA_BRANDS_SQL),
    ("negative_bias_brands", insights.NEGATIVE_BIAS_BRANDS_SQL),
    ("positive_bias_brands", insights.POSITIVE_BIAS_BRANDS_SQL),
    ("error_heavy_brands", insights.ERROR_HEAVY_BRANDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES[:8], ids=[c[0] for c in CASES[:8]])
def test_odd_rows_match_reference_sql(spark, odd, name, sql):
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, duck(odd), sql)

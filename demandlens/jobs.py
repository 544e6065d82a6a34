"""Runnable jobs: each takes a Spark session and a folder of Parquet tables.

A job reads the tables it needs from ``tables_dir`` (``demand.parquet``,
``portfolios.parquet``, ...), runs one result of the library over all their
rows and returns the result as a DataFrame, with the report month fixed by
``as_of``.  The functions here only wire inputs to operators; the logic lives
in :mod:`demandlens.operators`, :mod:`demandlens.plans`,
:mod:`demandlens.sources` and :mod:`demandlens.streaming`.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.functions.expr import add_months, report_month
from demandlens.operators import (
    accuracy, approx, attention, drift, extract, forecast_value, insights, metrics, quality, rollup, scope, usage,
)
from demandlens.operators import history as hist
from demandlens.operators import miss_risk as miss_model
from demandlens.operators.rollup import DEFAULT_AS_OF
from demandlens.plans import refresh, report, review
from demandlens.plans.analysis import PortfolioAnalysis, write_insights
from demandlens.sources import reach_store, sinks, stores
from demandlens.sources.workspace import run_dir, staged
from demandlens.sources.tables import (
    conform, quarantined, read_demand, read_history, read_portfolios, read_raw_demand, read_scope_snapshots,
    read_star, read_usage_events, table_path,
)

AS_OF = DEFAULT_AS_OF


def analysis(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> PortfolioAnalysis:
    return PortfolioAnalysis.from_tables(spark, tables_dir, as_of=as_of)


def portfolio_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report definitions split into one row per list member."""
    return scope.portfolio_members(read_portfolios(spark, table_path(tables_dir, "portfolios")))


def portfolio_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each portfolio's demand rows, with report key and unit conversion."""
    a = analysis(spark, tables_dir)
    return a.scoped.select(*scope.SCOPE_COLUMNS)


def brand_level_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level 5 or level 6 brands per portfolio."""
    return scope.brand_level_choice(analysis(spark, tables_dir).scoped)


def item_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoped demand summed to item, brand and month with blended volume."""
    return analysis(spark, tables_dir).rollup


def top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 900 items with most blended volume per portfolio."""
    return analysis(spark, tables_dir).top


def history_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years of growth history each portfolio shows."""
    return analysis(spark, tables_dir).depth


def item_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top items' blended monthly volume as one wide row each."""
    a = analysis(spark, tables_dir)
    return rollup.item_month_pivot(a.rollup, a.top, a.as_of)


def forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors, accuracies, bias and FVA per capped rollup row."""
    return analysis(spark, tables_dir).errors.drop("blended")


def xyz_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand-variability class per panel item."""
    a = analysis(spark, tables_dir)
    return metrics.xyz_segments(a.panel_base, a.as_of).drop("total_actual")


def error_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change in accuracy and absolute error per panel item."""
    return metrics.error_deltas(analysis(spark, tables_dir).panel_base)


def trailing_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-month shares, bias, accuracy and FVA per panel item."""
    a = analysis(spark, tables_dir)
    return metrics.trailing_kpis(a.panel_base, a.as_of)


def scored_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item x month table with every item metric."""
    return analysis(spark, tables_dir).panel


def fidelity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot change per rollup row over the next seven months."""
    return analysis(spark, tables_dir).fidelity


def fidelity_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten least stable items per portfolio, by month."""
    a = analysis(spark, tables_dir)
    return insights.fidelity_items(a.fidelity, a.as_of)


def brand_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly brand volume, growth, change in growth and volume share."""
    return analysis(spark, tables_dir).growth


def brand_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand-month error sums and unfloored accuracies."""
    return analysis(spark, tables_dir).brand_acc


def brand_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands ranked by last month's error share."""
    return analysis(spark, tables_dir).scorecard


def brand_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand error share against order share over three months."""
    return analysis(spark, tables_dir).contribution.select(
        "portfolio_id", "brand", "actual_3m", "df_abs_err_3m", "orders_share", "df_err_share", "err_ratio"
    )


def growth_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten brands whose growth changes most next year."""
    return analysis(spark, tables_dir).growth_shifts


def growth_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: five largest brands with a growth shift above nine points."""
    a = analysis(spark, tables_dir)
    return insights.growth_brands(a.growth, a.as_of)


def negative_fva_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: brands where the final forecast lost accuracy to the statistical one."""
    return insights.negative_fva_brands(analysis(spark, tables_dir).scorecard)


def negative_bias_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: over-forecast brands."""
    return insights.negative_bias_brands(analysis(spark, tables_dir).scorecard)


def positive_bias_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: under-forecast brands."""
    return insights.positive_bias_brands(analysis(spark, tables_dir).scorecard)


def error_heavy_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: brands carrying more error than orders."""
    return insights.error_heavy_brands(analysis(spark, tables_dir).contribution)


def negative_fva_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten items with most error among those where the final forecast lost to the statistical one."""
    a = analysis(spark, tables_dir)
    return insights.negative_fva_items(a.panel, a.as_of)


def negative_bias_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over-forecast items among the 80 largest error shares."""
    a = analysis(spark, tables_dir)
    return insights.negative_bias_items(a.panel, a.as_of)


def positive_bias_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Under-forecast items among the 80 largest error shares."""
    a = analysis(spark, tables_dir)
    return insights.positive_bias_items(a.panel, a.as_of)


def error_increase_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose error rose most last month."""
    a = analysis(spark, tables_dir)
    return insights.error_increase_items(a.panel, a.as_of)


def error_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty items whose error share most exceeds their order share."""
    a = analysis(spark, tables_dir)
    return insights.error_contributors(a.panel, a.as_of)


def _demand(spark: SparkSession, tables_dir: str, before=None) -> DataFrame:
    return read_demand(spark, table_path(tables_dir, "demand"), before=before)


def dataset_accuracy_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per dataset and closed month at item-location level."""
    return accuracy.dataset_accuracy_trend(_demand(spark, tables_dir, before=AS_OF), AS_OF)


def forecast_lag_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final-forecast accuracy by snapshot lag per dataset and closed month."""
    return accuracy.forecast_lag_accuracy(_demand(spark, tables_dir, before=AS_OF), AS_OF)


def location_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per dataset, country and closed month."""
    return accuracy.location_accuracy(_demand(spark, tables_dir, before=AS_OF), AS_OF)


def hierarchy_accuracy_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per dataset and month at every product hierarchy level down to product line."""
    return accuracy.hierarchy_accuracy_rollup(_demand(spark, tables_dir, before=AS_OF), AS_OF)


def portfolio_accuracy_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each portfolio's monthly accuracy, value added and bias over the last year."""
    a = analysis(spark, tables_dir)
    return accuracy.portfolio_accuracy_summary(a.errors, a.as_of)


def portfolio_accuracy_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of last month's item accuracy per portfolio."""
    a = analysis(spark, tables_dir)
    return accuracy.portfolio_accuracy_quantiles(a.panel, a.as_of)


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item mix by variability class per portfolio."""
    a = analysis(spark, tables_dir)
    return accuracy.segment_summary(metrics.xyz_segments(a.panel_base, a.as_of))


def dataset_distinct_items_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct items per dataset and month."""
    return approx.dataset_distinct_items_approx(_demand(spark, tables_dir))


def heavy_items_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items carrying at least one percent of their dataset's order volume."""
    return approx.heavy_items_approx(_demand(spark, tables_dir))


def fact_orphan_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse facts the extract would drop for a missing dimension row."""
    return quality.fact_orphan_check(*read_star(spark, tables_dir))


def item_path_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items carrying more than one product hierarchy path."""
    return quality.item_path_conflicts(_demand(spark, tables_dir))


def demand_duplicate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated and restated rows per demand dataset."""
    return quality.demand_duplicate_check(_demand(spark, tables_dir))


def portfolio_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems with each report definition."""
    a = analysis(spark, tables_dir)
    raw = read_raw_demand(spark, table_path(tables_dir, "demand"))
    return quality.portfolio_validate(a.portfolios, raw, a.scoped)


def portfolio_entry_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of report definitions that match no demand, with the spelling probably meant."""
    return quality.portfolio_entry_check(_demand(spark, tables_dir), read_portfolios(spark, table_path(tables_dir, "portfolios")))


def miss_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that the final forecast misses an item, for the last closed months and the report month."""
    return miss_model.miss_risk(_demand(spark, tables_dir), AS_OF)


def portfolio_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand covered per portfolio and items cut by the top-item cap."""
    a = analysis(spark, tables_dir)
    return quality.portfolio_coverage(a.portfolios, a.scoped, a.rollup, a.top, a.as_of)


def portfolio_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of portfolios whose scopes share demand rows."""
    cells = quality.demand_cells(_demand(spark, tables_dir))
    portfolios = read_portfolios(spark, table_path(tables_dir, "portfolios"))
    return quality.portfolio_overlap(scope.scope_matches(cells, portfolios))


def uncovered_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand that no portfolio reviews, by dataset, franchise and country."""
    cells = quality.demand_cells(_demand(spark, tables_dir))
    portfolios = read_portfolios(spark, table_path(tables_dir, "portfolios"))
    return quality.uncovered_demand(scope.scope_matches(cells, portfolios, how="left"))


def demand_restatement_check(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Item-months a refresh keeps as stored although the warehouse now shows other orders."""
    last_kept = add_months(report_month(as_of), -2)
    stored = _demand(spark, tables_dir, before=add_months(last_kept, 1))
    facts = extract.star_rows(*read_star(spark, tables_dir), first_month=None, last_month=last_kept)
    return quality.demand_restatement_check(stored, facts)


def portfolio_brand_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands whose level or items changed between a portfolio's recorded report months."""
    return drift.brand_drift(read_scope_snapshots(spark, table_path(tables_dir, "scope_snapshots")))


def report_month_compare(spark: SparkSession, tables_dir: str, as_of=AS_OF, earlier=None) -> DataFrame:
    """Each portfolio's attention lists of two report months side by side; ``earlier`` is by default the month before."""
    now = analysis(spark, tables_dir, as_of)
    before = now.at(earlier or add_months(report_month(as_of), -1))
    lists = [attention.listed_items(a.write_shared().insight_tables()) for a in (before, now)]
    return attention.compare_lists(*lists)


def attention_uptake(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """How many items of each attention list readers acted on in the report month."""
    listed = attention.listed_items(analysis(spark, tables_dir, as_of).write_shared().insight_tables())
    return attention.attention_uptake(listed, _usage_log(spark, tables_dir), as_of)


def planner_worklist(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Each planner's items that need attention, across all their portfolios."""
    a = analysis(spark, tables_dir, as_of).write_shared()
    return attention.planner_worklist(attention.listed_items(a.insight_tables()), a.portfolios, _usage_log(spark, tables_dir), as_of)


def override_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where planners' changes to the statistical forecast helped or hurt."""
    return forecast_value.override_effect(analysis(spark, tables_dir).panel, AS_OF)


def recommended_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coming months with both forecasts weighted by how well they served each item."""
    return forecast_value.recommended_forecast(staged(analysis(spark, tables_dir).panel, "scored-panel"), AS_OF)


def error_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast errors of the last three closed months in money, per portfolio item."""
    a = analysis(spark, tables_dir)
    return forecast_value.error_cost(a.demand, a.portfolios, AS_OF)


def naive_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both forecasts against repeating last year's orders."""
    return forecast_value.naive_benchmark(_demand(spark, tables_dir, before=AS_OF), AS_OF)


def item_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different items ordered over a quarter, a year and two years, from stored monthly sketches."""
    store = run_dir(spark, "item-sketches")
    reach_store.write_item_sketches(_demand(spark, tables_dir), store)
    return reach_store.item_reach(spark, store)


def history_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest written history row per portfolio, month and item."""
    return hist.history_latest(read_history(spark, table_path(tables_dir, "metric_history")))


def history_accuracy_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded accuracy per portfolio and past report month."""
    return hist.history_accuracy_trend(history_latest(spark, tables_dir))


def history_segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items moving between variability classes month to month."""
    return hist.history_segment_migration(history_latest(spark, tables_dir))


def _usage_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.usage_log_ingest(read_usage_events(spark, table_path(tables_dir, "usage_events")))


def usage_section_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies, clicks and items per report title and section."""
    return usage.usage_section_counts(_usage_log(spark, tables_dir))


def usage_item_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items ranked by reader actions across reports."""
    return usage.usage_item_engagement(_usage_log(spark, tables_dir))


def trend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly drill-down lines per panel item."""
    a = analysis(spark, tables_dir)
    return report.trend_series(a.panel, a.as_of)


def growth_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth-shift brands with yearly growth and volume nested."""
    return report.growth_tree(analysis(spark, tables_dir).growth_shifts)


def mail_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One mail record per portfolio with the five chart datasets; nothing is sent."""
    a = analysis(spark, tables_dir)
    charts = {k: v for k, v in a.insight_tables().items() if k in report.CHART_TABLES}
    return report.mail_outbox(a.portfolios, charts, a.as_of)


def report_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report document per portfolio."""
    a = analysis(spark, tables_dir)
    a.write_shared()
    return report.report_payload(a.portfolios, a.insight_tables(), a.panel, a.as_of, a.brand_levels)


def portfolio_insights_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every insight table and chart dataset for all portfolios, as one long table."""
    a = analysis(spark, tables_dir).write_shared()
    return write_insights(spark, a.insight_tables(), run_dir(spark, "insights"))


def report_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes each portfolio's report document to its own folder and reads the documents back."""
    docs = report_payload(spark, tables_dir)
    path = run_dir(spark, "reports")
    sinks.write_documents(docs, path)
    return sinks.read_documents(spark, path, docs.schema)


def monthly_review_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly review end to end; one row per portfolio says what was written for it."""
    history = _history_store(spark, tables_dir, "review-history")
    raw = read_raw_demand(spark, table_path(tables_dir, "demand"))
    return review.monthly_review(spark, analysis(spark, tables_dir), raw, run_dir(spark, "review"), history)


# Stores -------------------------------------------------------------------

EXTRACT_DATASET = extract.DEFAULT_DATASET


def demand_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed demand; rows that cannot be placed in a month go to a quarantine folder."""
    raw = read_raw_demand(spark, table_path(tables_dir, "demand"))
    quarantined(raw).write.mode("overwrite").parquet(run_dir(spark, "demand-quarantine"))
    return conform(raw)


def demand_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the whole demand table into an empty partitioned store and reads it back."""
    base = run_dir(spark, "demand-store")
    stores.load_demand(read_raw_demand(spark, table_path(tables_dir, "demand")), f"{base}/store", f"{base}/quarantine")
    return stores.read_demand_store(spark, f"{base}/store")


def _extract(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    return extract.demand_extract(*read_star(spark, tables_dir), dataset=dataset)


def demand_extract(spark: SparkSession, tables_dir: str, dataset: str = EXTRACT_DATASET) -> DataFrame:
    """Extracts the flat demand table from the star schema into a demand store and reads it back."""
    store = run_dir(spark, "demand-extract")
    stores.write_demand_rows(_extract(spark, tables_dir, dataset), store)
    return stores.read_demand_store(spark, store).filter(F.col("dataset") == dataset)


def demand_refresh(spark: SparkSession, tables_dir: str, dataset: str = EXTRACT_DATASET) -> DataFrame:
    """Refreshes one stored dataset from a fresh extract: months through M-2 stay, later ones are replaced."""
    base = run_dir(spark, "demand-refresh")
    store = f"{base}/store"
    stores.load_demand(read_raw_demand(spark, table_path(tables_dir, "demand")), store, f"{base}/quarantine")
    stores.refresh_demand(spark, store, _extract(spark, tables_dir, dataset), dataset, AS_OF)
    return stores.read_demand_store(spark, store).filter(F.col("dataset") == dataset)


def monthly_refresh_run(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Refreshes every demand dataset and the stored rollup; shows what changed per portfolio and month."""
    base = run_dir(spark, "monthly-refresh")
    portfolios = read_portfolios(spark, table_path(tables_dir, "portfolios"))
    stores.load_demand(read_raw_demand(spark, table_path(tables_dir, "demand")), f"{base}/demand", f"{base}/quarantine")
    refresh.build_rollup(spark, f"{base}/demand", f"{base}/rollup", portfolios)
    return refresh.monthly_refresh(
        spark, f"{base}/demand", f"{base}/rollup", read_star(spark, tables_dir), portfolios, as_of, f"{base}/run")


def _history_store(spark: SparkSession, tables_dir: str, name: str) -> str:
    store = run_dir(spark, name)
    stores.import_history(read_history(spark, table_path(tables_dir, "metric_history")), store)
    return store


def history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces each portfolio's M-1 history slice with the new scored panel rows."""
    store = _history_store(spark, tables_dir, "history-upsert")
    a = analysis(spark, tables_dir).write_shared()
    rows = stores.history_rows(a.panel, a.as_of, _dt.datetime.now().replace(microsecond=0))
    stores.upsert_history(spark, store, rows, a.portfolios, a.as_of)
    return stores.read_history_store(spark, store)


def history_backfill(spark: SparkSession, tables_dir: str, first="2023-07-01", last="2024-07-01",
                     store: Optional[str] = None, run: Optional[str] = None) -> DataFrame:
    """Rebuilds the history month by month, as if the monthly run had happened each month.

    Each month's slices are written before the next month starts and a
    progress marker follows them.  A restart on the same ``store`` with the same
    ``run`` name resumes at the first month not yet done; any other run rebuilds
    all months.  The report-month independent rollup is computed once.
    """
    if store is None:
        store = _history_store(spark, tables_dir, "history-backfill")
    progress = f"{store}/_progress/{run or uuid.uuid4().hex}"
    done = stores.done_months(spark, progress)
    base = analysis(spark, tables_dir)
    month = report_month(first)
    while month <= report_month(last):
        if month not in done:
            a = base.at(month).write_shared()
            rows = stores.history_rows(a.panel, month, _dt.datetime.now().replace(microsecond=0))
            stores.upsert_history(spark, store, rows, a.portfolios, month)
            stores.record_progress(spark, progress, month)
        month = add_months(month, 1)
    return stores.read_history_store(spark, store)


def usage_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends kept usage events to the usage log, each delivery once, and reads the log back."""
    log = run_dir(spark, "usage-log")
    events = usage.usage_events_kept(read_usage_events(spark, table_path(tables_dir, "usage_events")))
    stores.append_usage_log(spark, events, log)
    return stores.read_usage_log(spark, log)

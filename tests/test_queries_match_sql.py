"""Check every deterministic query against its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cashtide.operators.skew import SLICE_ROWS_OPTION
from cashtide.queries import (
    baselines,
    baselines_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    inputs_sql,
    model_inputs,
    model_inputs_sql,
    planning,
    planning_sql,
    reports,
    reports_sql,
    updates,
    updates_sql,
)
from tests.compare import assert_same_rows, run_duckdb_query

SQL_BY_QUERY = {
    ingestion.ingest_orders: inputs_sql.CLEAN_ORDERS,
    ingestion.stage_snapshots: ingestion_sql.SNAPSHOT_SIZES,
    ingestion.rejected_orders: ingestion_sql.REJECTED_ROWS,
    ingestion.cleaning_report: ingestion_sql.CLEANING_COUNTS,
    ingestion.source_diagnostics: ingestion_sql.SOURCE_COVERAGE,
    features.enrich_orders: features_sql.ENRICHED_ORDERS,
    features.scan_stage_csv: features_sql.ENRICHED_ORDERS,
    updates.apply_new_exports: updates_sql.CHANGED_FEATURES,
    features.holiday_calendar: features_sql.HOLIDAYS,
    features.calendar_features: features_sql.CALENDAR_FEATURES,
    features.seasonal_features: features_sql.SEASONAL_FEATURES,
    features.order_state_features: features_sql.STATE_FEATURES,
    features.history_features: features_sql.HISTORY_FEATURES,
    features.amount_signal_features: features_sql.AMOUNT_FEATURES,
    features.consumption_features: features_sql.CONSUMPTION,
    features.raw_consumption: features_sql.RAW_CONSUMPTION,
    features.insurance_fill_ratio: features_sql.INSURANCE_FILL_RATIOS,
    reports.clean_summary: reports_sql.ORDER_SUMMARY,
    reports.enrichment_summary: reports_sql.ENRICHED_SUMMARY,
    reports.fleet_analysis: reports_sql.WEEKDAY_STATISTICS,
    reports.atm_analysis: reports_sql.ATM_PATTERNS,
    reports.atm_weekday_stats: reports_sql.ATM_WEEKDAY_STATISTICS,
    reports.weekend_comparison: reports_sql.WEEKEND_MEANS,
    reports.amount_histogram: reports_sql.AMOUNT_HISTOGRAMS,
    reports.latest_snapshot: reports_sql.LATEST_ORDERS,
    reports.history_preview: reports_sql.FIRST_HISTORY_LINES,
    baselines.forecast_level_baselines: baselines_sql.LEVEL_FORECASTS,
    baselines.forecast_weekday_mean: baselines_sql.WEEKDAY_FORECASTS,
    baselines.forecast_seasonal_naive: baselines_sql.SEASONAL_FORECASTS,
    baselines.forecast_trend: baselines_sql.TREND_FORECASTS,
    baselines.forecast_ensemble: baselines_sql.ENSEMBLE_FORECASTS,
    baselines.forecast_period: baselines_sql.JANUARY_FORECAST,
    baselines.forecast_summary: baselines_sql.FORECAST_TOTALS,
    baselines.top_forecast_atms: baselines_sql.BUSIEST_ATMS,
    baselines.forecast_range: baselines_sql.WEEK_FORECASTS,
    baselines.forecast_comparison: baselines_sql.FORECAST_COMPARISON,
    baselines.temporal_splits: baselines_sql.SPLITS,
    baselines.baseline_leaderboard: baselines_sql.LEADERBOARD,
    baselines.baseline_cross_validation: baselines_sql.FOLD_ERRORS,
    baselines.baseline_cv_ranking: baselines_sql.BEST_ACROSS_FOLDS,
    baselines.best_baseline_per_atm: baselines_sql.BEST_PER_ATM,
    baselines.forecast_per_denomination: baselines_sql.CONSUMPTION_FORECASTS,
    baselines.denomination_model_comparison: baselines_sql.CONSUMPTION_ERRORS,
    planning.replenishment_plan: planning_sql.PLAN,
    planning.configured_replenishment_plan: planning_sql.CONFIGURED_PLAN,
    planning.month_end_plans: planning_sql.MONTH_END_PLANS,
    planning.plan_summary: planning_sql.PLAN_TOTALS,
    planning.agency_note_demand: planning_sql.NOTES_BY_AGENCY,
    planning.atm_configuration: planning_sql.ATM_CONFIGURATION,
    planning.stuck_cassettes: planning_sql.STUCK_CASSETTES,
    planning.historical_dmq: planning_sql.CURRENT_CONSUMPTION,
    planning.pending_inflow: planning_sql.PENDING_INFLOW,
    planning.top_up_orders: planning_sql.TOP_UPS,
    planning.stockout_risk: planning_sql.STOCKOUT_RISKS,
    planning.order_selection: planning_sql.CHOSEN_ORDERS,
    planning.order_totals: planning_sql.DRAFT_TOTALS,
    planning.carrier_caps: planning_sql.DRAFTS_WITHIN_CARRIER_LIMITS,
    planning.insurance_caps: planning_sql.DRAFTS_WITHIN_INSURANCE,
    planning.agency_allocation: planning_sql.DRAFTS_WITHIN_SHARED_INSURANCE,
    model_inputs.history_stats: model_inputs_sql.TARGET_STATISTICS,
    model_inputs.constant_targets: model_inputs_sql.CONSTANT_TARGETS,
    model_inputs.seasonal_mean_lookup: model_inputs_sql.SEASONAL_MEANS,
    model_inputs.base_row_features: model_inputs_sql.BASE_ROWS,
    model_inputs.horizon_pairs: model_inputs_sql.ORDER_PAIRS,
    model_inputs.training_matrix: model_inputs_sql.TRAINING_EXAMPLES,
    model_inputs.scoring_features: model_inputs_sql.SCORING_EXAMPLES,
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Return the directory of either the sample dataset or the dataset with edge-case values and hot keys."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir, awkward_dir):
    """Yield a future for each selected query. Running queries concurrently is much faster on tables this small."""
    session = spark.newSession()
    if data_dir == awkward_dir:
        session.conf.set(SLICE_ROWS_OPTION, "50")
    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if "query" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(lambda q: q(session, data_dir).toArrow(), query)
            for query in dict.fromkeys(selected)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, query):
    assert_same_rows(
        results[query].result(), run_duckdb_query(data_dir, SQL_BY_QUERY[query])
    )


def test_merged_export_matches_reference_sql(spark, medium_dir):
    expected = run_duckdb_query(medium_dir, ingestion_sql.MERGED_EXPORT)
    assert_same_rows(ingestion.merge_header_detail(spark, medium_dir), expected)

"""Tests that every query expressible in SQL matches its reference SQL run in DuckDB."""

import pytest

from cotrend.plans import (
    cases,
    cases_sql,
    correlations,
    correlations_sql,
    load_steps,
    load_steps_sql,
    reviews,
    reviews_sql,
    series_steps,
    series_steps_sql,
    shared_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
    weekly,
    weekly_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    weekly.resumed_weekly_rows: weekly_sql.RESUMED_WEEKLY_ROWS,
    weekly.weekly_running_moments: weekly_sql.WEEKLY_RUNNING_MOMENTS,
    weekly.latest_weekly_rows: weekly_sql.LATEST_WEEKLY_ROWS,
    weekly.correlation_by_period: weekly_sql.CORRELATION_BY_PERIOD,
    tables.counts_after_mark: tables_sql.COUNTS_AFTER_MARK,
    cases.ingest_case_series: cases_sql.INGEST_CASE_SERIES,
    cases.reset_and_backfill: cases_sql.RESET_AND_BACKFILL,
    cases.validate_payloads: cases_sql.VALIDATE_PAYLOADS,
    cases.case_load_log: cases_sql.CASE_LOAD_LOG,
    cases.upsert_case_revisions: cases_sql.UPSERT_CASE_REVISIONS,
    cases.case_revision_history: cases_sql.CASE_REVISION_HISTORY,
    cases.daily_new_cases: shared_sql.DAILY_NEW_CASES,
    cases.interpolate_case_gaps: cases_sql.INTERPOLATE_CASE_GAPS,
    cases.weekly_new_cases: cases_sql.WEEKLY_NEW_CASES,
    cases.case_series_quality: cases_sql.CASE_SERIES_QUALITY,
    cases.area_pair_correlation: cases_sql.AREA_PAIR_CORRELATION,
    cases.area_comovement_groups: cases_sql.AREA_COMOVEMENT_GROUPS,
    reviews.daily_keyword_counts: shared_sql.DAILY_KEYWORD_COUNTS,
    reviews.incremental_keyword_counts: reviews_sql.INCREMENTAL_KEYWORD_COUNTS,
    reviews.clean_review_text: reviews_sql.CLEAN_REVIEW_TEXT,
    reviews.review_load_quality: reviews_sql.REVIEW_LOAD_QUALITY,
    reviews.lost_review_days: reviews_sql.LOST_REVIEW_DAYS,
    reviews.negation_aware_counts: reviews_sql.NEGATION_AWARE_COUNTS,
    reviews.keyword_flag_accuracy: reviews_sql.KEYWORD_FLAG_ACCURACY,
    reviews.keyword_match_forms: reviews_sql.KEYWORD_MATCH_FORMS,
    reviews.term_correlation_search: reviews_sql.TERM_CORRELATION_SEARCH,
    reviews.topic_weekly_counts: reviews_sql.TOPIC_WEEKLY_COUNTS,
    reviews.topic_correlation: reviews_sql.TOPIC_CORRELATION,
    reviews.complaint_spikes: reviews_sql.COMPLAINT_SPIKES,
    reviews.monthly_flagged_share: reviews_sql.MONTHLY_FLAGGED_SHARE,
    weekly.weekly_correlation: shared_sql.WEEKLY_CORRELATION,
    weekly.weekly_table_via_database: shared_sql.WEEKLY_CORRELATION,
    weekly.refresh_weekly_correlation: weekly_sql.REFRESH_WEEKLY_CORRELATION,
    weekly.correlation_as_known: weekly_sql.CORRELATION_AS_KNOWN,
    weekly.undo_review_reloads: weekly_sql.REVIEWS_WITHOUT_RELOADS,
    weekly.report_weekly_series: weekly_sql.REPORT_WEEKLY_SERIES,
    weekly.report_current_correlation: weekly_sql.REPORT_CURRENT_CORRELATION,
    weekly.report_correlation_history: weekly_sql.REPORT_CORRELATION_HISTORY,
    correlations.area_weekly_correlation: shared_sql.AREA_WEEKLY_CORRELATION,
    correlations.overall_correlation: correlations_sql.OVERALL_CORRELATION,
    correlations.top_correlated_products: correlations_sql.TOP_CORRELATED_PRODUCTS,
    correlations.rolling_correlation: correlations_sql.ROLLING_CORRELATION,
    correlations.lagged_correlation: correlations_sql.LAGGED_CORRELATION,
    correlations.rank_correlation: correlations_sql.RANK_CORRELATION,
    correlations.correlation_breakpoint: correlations_sql.CORRELATION_BREAKPOINT,
    correlations.confounder_adjusted_correlation: correlations_sql.CONFOUNDER_ADJUSTED_CORRELATION,
    correlations.case_wave_complaints: correlations_sql.CASE_WAVE_COMPLAINTS,
    correlations.case_nowcast_backtest: correlations_sql.CASE_NOWCAST_BACKTEST,
    correlations.nowcast_error_by_area: correlations_sql.NOWCAST_ERROR_BY_AREA,
    correlations.most_influential_week: correlations_sql.MOST_INFLUENTIAL_WEEK,
    correlations.category_correlation: correlations_sql.CATEGORY_CORRELATION,
    correlations.denial_weekly_correlation: correlations_sql.DENIAL_WEEKLY_CORRELATION,
    correlations.pooled_group_correlation: correlations_sql.POOLED_GROUP_CORRELATION,
    tables.load_delay_profile: tables_sql.LOAD_DELAY_PROFILE,
    tables.read_marks: tables_sql.READ_MARKS,
    tables.quarantine_stored_rows: tables_sql.QUARANTINE_STORED_ROWS,
    tables.reviews_after_mark_sql: tables_sql.REVIEWS_AFTER_MARK,
    streams.stream_ingest_cases: streams_sql.STREAM_INGEST_CASES,
    streams.stream_daily_keyword_counts: streams_sql.STREAM_DAILY_KEYWORD_COUNTS,
    streams.stream_daily_new_cases: streams_sql.STREAM_DAILY_NEW_CASES,
    streams.stream_weekly_correlation: shared_sql.WEEKLY_CORRELATION,
    load_steps.json_path: load_steps_sql.JSON_PATH,
    load_steps.map_to_rows: load_steps_sql.MAP_TO_ROWS,
    load_steps.json_payload_scan: load_steps_sql.JSON_PAYLOAD_SCAN,
    load_steps.run_date_guard: load_steps_sql.RUN_DATE_GUARD,
    load_steps.strip_text: load_steps_sql.STRIP_TEXT,
    load_steps.remove_emoji: load_steps_sql.REMOVE_EMOJI,
    load_steps.drop_blank_text: reviews_sql.NON_BLANK_REVIEWS,
    load_steps.create_table_if_absent: load_steps_sql.CREATED_TABLE_SIZES,
    load_steps.table_scan: load_steps_sql.REVIEW_TABLE,
    load_steps.drop_table: load_steps_sql.TABLE_SIZES_AFTER_DROP,
    load_steps.append_table: load_steps_sql.RESTATED_CASE_TABLE,
    series_steps.parse_date: series_steps_sql.PARSE_DATE,
    series_steps.format_date: series_steps_sql.FORMAT_DATE,
    series_steps.shift_date: series_steps_sql.SHIFT_DATE,
    series_steps.max_date: series_steps_sql.MAX_DATE,
    series_steps.batch_row_count: series_steps_sql.BATCH_ROW_COUNT,
    series_steps.filter_after_mark: series_steps_sql.FILTER_AFTER_MARK,
    series_steps.latest_rows: series_steps_sql.LATEST_ROWS,
    series_steps.keyword_flag: series_steps_sql.KEYWORD_FLAG,
    series_steps.filter_flagged: series_steps_sql.FILTER_FLAGGED,
    series_steps.daily_count: series_steps_sql.DAILY_COUNT,
    series_steps.daily_flagged_count: series_steps_sql.DAILY_FLAGGED_COUNT,
    series_steps.left_join_counts: series_steps_sql.LEFT_JOIN_COUNTS,
    series_steps.project_rename: series_steps_sql.PROJECT_RENAME,
    series_steps.sort_by_date: series_steps_sql.SORT_BY_DATE,
    series_steps.right_join_series: series_steps_sql.RIGHT_JOIN_SERIES,
    series_steps.fill_zero: series_steps_sql.FILL_ZERO,
    series_steps.weekly_sum: series_steps_sql.WEEKLY_SUM,
    series_steps.weekly_gap_fill: series_steps_sql.WEEKLY_GAP_FILL,
    series_steps.pearson_corr: series_steps_sql.PEARSON_CORR,
    series_steps.expanding_corr: shared_sql.WEEKLY_CORRELATION,
    series_steps.round_coefficient: series_steps_sql.ROUND_COEFFICIENT,
}

# These queries need looser tolerances: they return differences of case totals in the millions, not coefficients.
TOLERANCES = {
    cases.interpolate_case_gaps: 1e-6,
    correlations.case_nowcast_backtest: 1e-4,
    correlations.nowcast_error_by_area: 1e-4,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir),
        data_dir,
        REFERENCE_SQL[query],
        TOLERANCES.get(query, 1e-9),
    )

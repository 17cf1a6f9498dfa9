"""Compare each query that has a SQL equivalent with its DuckDB result, row by row."""

from deskledger.queries import (
    calls,
    calls_sql,
    changes,
    changes_sql,
    publishing,
    publishing_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
)
from tests.helpers import assert_matches_sql, parametrize_queries

EXPECTED_SQL = {
    calls.agent_busy_time: calls_sql.AGENT_BUSY_TIME,
    calls.agent_work_rank: calls_sql.AGENT_WORK_RANK,
    calls.agent_work_time: calls_sql.WORK_BY_CENTER,
    calls.call_duration_outliers: calls_sql.CALL_DURATION_OUTLIERS,
    calls.clock_change_gap_errors: calls_sql.CLOCK_CHANGE_ERRORS,
    calls.hourly_load_profile: calls_sql.HOURLY_LOAD_PROFILE,
    calls.longest_calls_per_center: calls_sql.LONGEST_CALLS,
    calls.month_shift_by_zone: calls_sql.MONTH_SHIFT_BY_ZONE,
    calls.peak_concurrent_calls: calls_sql.PEAK_CONCURRENT_CALLS,
    calls.post_resolution_gap: calls_sql.CALLS_WITH_GAP,
    calls.recorded_duration_check: calls_sql.RECORDED_DURATION_CHECK,
    calls.survey_gap_by_center: calls_sql.GAPS_AND_RATINGS_BY_CENTER,
    changes.apply_changes: changes_sql.INTERACTIONS_AFTER_MARCH_ONLY,
    changes.compact_deltas: changes_sql.NET_DELTA,
    changes.delta_conflicts: changes_sql.DELTA_CONFLICTS,
    changes.delta_effect_audit: changes_sql.DELTA_EFFECTS,
    changes.interaction_history: changes_sql.INTERACTION_HISTORY,
    changes.late_change_matrix: changes_sql.LATE_CHANGE_MATRIX,
    changes.replay_changes: changes_sql.CURRENT_INTERACTIONS,
    changes.replay_selected_months: changes_sql.INTERACTIONS_AFTER_SELECTED_MONTHS,
    changes.report_restatements: changes_sql.REPORT_RESTATEMENTS,
    changes.schema_drift_merge: changes_sql.CURRENT_AGENTS,
    changes.snapshot_diff: changes_sql.SNAPSHOT_DIFF,
    publishing.backfill_late_month: publishing_sql.LATE_MONTH_REPAIR,
    publishing.etl_catalog_publish: publishing_sql.CONTROL_TOTALS,
    publishing.etl_refresh_and_answer: publishing_sql.ANSWER_MEASURES,
    publishing.etl_restart_after_stop: publishing_sql.CURRENT_ROWS_PER_KEY,
    publishing.export_csv: publishing_sql.CLEANED_SNAPSHOT_WITHOUT_EMPTY_TEXT,
    publishing.export_json: publishing_sql.CLEANED_SNAPSHOT,
    publishing.incremental_month_upsert: publishing_sql.INTERACTIONS_WITH_LOAD_MONTH,
    publishing.incremental_report_refresh: publishing_sql.REPORT_CHANGES,
    quality.clean_interactions: quality_sql.CLEANED_CURRENT_INTERACTIONS,
    quality.coerce_ratings: quality_sql.NUMERIC_RATINGS,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.localize_timestamps: quality_sql.EASTERN_TIMES,
    quality.orphan_references: quality_sql.ORPHAN_REFERENCES,
    quality.quarantine_bad_interactions: quality_sql.QUARANTINED_INTERACTIONS,
    quality.rekeyed_interaction_groups: quality_sql.REKEYED_GROUPS,
    quality.resolve_duplicate_keys: quality_sql.LAST_LOGGED_INTERACTIONS,
    quality.time_conversion_losses: quality_sql.TIMESTAMP_FORMATS,
    quality.validate_keys: quality_sql.KEY_CHECKS,
    reports.call_duration_rank: reports_sql.CALL_DURATION_RANK,
    reports.center_monthly_trend: reports_sql.CENTER_MONTHLY_TREND,
    reports.monthly_volume_rank: reports_sql.MONTHLY_VOLUME_RANK,
    reports.quarter_center_totals: reports_sql.FIRST_QUARTER_TOTALS,
    reports.report_reconciliation: reports_sql.REPORT_RECONCILIATION,
    reports.report_subtotals: reports_sql.REPORT_SUBTOTALS,
    reports.report_with_historic_names: reports_sql.REPORT_WITH_HISTORIC_NAMES,
    reports.satisfaction_by_department: reports_sql.SATISFACTION_BY_DEPARTMENT,
    reports.support_report: reports_sql.SUPPORT_REPORT,
}


@parametrize_queries(*EXPECTED_SQL)
def test_query_matches_sql(data_dir, query, result):
    assert_matches_sql(result, data_dir, EXPECTED_SQL[query])


@parametrize_queries(reports.monthly_volume_rank, reports.call_duration_rank)
def test_rankings_are_sorted_by_rank(result):
    ranks = result["rank"].to_pylist()
    assert ranks == sorted(ranks)


@parametrize_queries(calls.post_resolution_gap)
def test_calls_are_sorted_by_duration_desc_nulls_last(result):
    minutes = result["call_duration_minutes"].to_pylist()
    assert minutes == sorted(minutes, key=lambda value: (value is None, -(value or 0)))


@parametrize_queries(quality.clean_interactions)
def test_cleaned_interactions_are_sorted_by_key_nulls_last(result):
    keys = result["interaction_id"].to_pylist()
    assert keys == sorted(keys, key=lambda key: (key is None, key or ""))

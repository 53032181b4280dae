"""Verify that each SQL-expressible query matches the DuckDB result on the same dataset."""

import pytest

from ebbwatch.plans import (
    archive,
    archive_sql,
    community,
    community_sql,
    dashboard,
    dashboard_sql,
    inputs_sql,
    quality,
    quality_sql,
    risk,
    risk_sql,
    signals,
    signals_sql,
)
from tests.comparing import assert_matches_sql, sql_rows

SQL_BY_QUERY = {
    archive.archive_scan: archive_sql.SCANNED_EVENTS,
    archive.archive_batch_job: archive_sql.FEATURES_OF_DUMPS,
    archive.watchlist_scan: inputs_sql.LISTED_NAMES,
    archive.archive_to_bronze: archive_sql.BRONZE_OF_ARCHIVE,
    archive.stream_dumps_to_bronze: archive_sql.BRONZE_OF_DUMPS,
    archive.bronze_retention: archive_sql.RETENTION_REPORT,
    archive.backfill_raw_events: archive_sql.BACKFILLED_RAW_TABLE,
    dashboard.latest_weeks: dashboard_sql.LATEST_WEEKS,
    dashboard.top_repos: dashboard_sql.MOST_ACTIVE_REPOS,
    dashboard.latest_events: dashboard_sql.LATEST_EVENTS,
    dashboard.dashboard_refresh: dashboard_sql.PANEL_ENTRIES,
    dashboard.stream_live_feed: dashboard_sql.LATEST_EVENTS_AFTER_INGEST,
    dashboard.activity_by_repo: dashboard_sql.ACTIVITY_RANKING,
    dashboard.coverage_summary: dashboard_sql.COVERAGE,
    quality.layer_counts: quality_sql.LAYER_SIZES,
    quality.archive_file_audit: quality_sql.LINES_BY_CLASS,
    quality.missing_dump_hours: quality_sql.MISSING_HOURS,
    quality.archive_live_reconciliation: quality_sql.IDS_BY_SOURCE,
    quality.watchlist_audit: quality_sql.WATCHLIST_MATCHES,
    quality.approx_watchlist_candidates: quality_sql.BUSIEST_UNWATCHED_REPOS,
    quality.duplicate_message_report: quality_sql.DUPLICATE_MESSAGES,
    signals.silent_streaks: signals_sql.INACTIVE_STREAKS,
    signals.baseline_deviation: signals_sql.DEVIATION_FROM_BASELINE,
    signals.activity_trend: signals_sql.LEVEL_AND_SLOPE,
    signals.warning_lead_time: signals_sql.WARNING_LEAD_TIME,
    signals.recent_activity: signals_sql.RECENT_COUNTS,
    signals.live_momentum: signals_sql.MOMENTUM_OF_STORED_EVENTS,
    signals.repo_last_activity: signals_sql.LAST_ACTIVITY,
    signals.release_cadence: signals_sql.RELEASE_GAPS,
    signals.stream_activity_windows: signals_sql.SLIDING_WINDOW_COUNTS,
    signals.stream_momentum: signals_sql.MOMENTUM_OF_TOPIC,
    signals.stream_silence_alerts: signals_sql.INACTIVITY_GAPS,
    community.maintainer_concentration: community_sql.TOP_PUSHERS,
    community.unanswered_issues: community_sql.ISSUE_RESPONSES,
    community.renamed_repo_groups: community_sql.REPO_ALIAS_GROUPS,
    community.weekly_features_across_renames: community_sql.PROJECT_FEATURES,
    community.fork_successors: community_sql.SUCCESSOR_FORKS,
    community.fork_lineage: community_sql.FORK_ANCESTRY,
    risk.abandonment_labels: risk_sql.WEEK_LABELS,
    risk.decline_rule_metrics: risk_sql.RULE_METRICS,
    risk.feature_drift: risk_sql.FEATURE_DRIFT,
    community.pull_request_backlog: community_sql.OPEN_PULL_REQUESTS,
}
JSON_COLUMNS = {archive.archive_scan: ["payload"]}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


def assert_query_matches_sql(query, spark, data_dir):
    assert_matches_sql(
        query(spark, data_dir),
        data_dir,
        SQL_BY_QUERY[query],
        JSON_COLUMNS.get(query, ()),
    )


@parametrize_queries
def test_matches_sql_on_sample_data(spark, sample_dir, query):
    assert_query_matches_sql(query, spark, sample_dir)


@parametrize_queries
def test_matches_sql_on_edge_cases_with_large_scale_plans(
    spark, odd_dir, as_if_large, query
):
    assert sql_rows(
        odd_dir, SQL_BY_QUERY[query]
    ), "the odd rows should give this query something to do"
    assert_query_matches_sql(query, spark, odd_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_query_matches_sql(query, spark, empty_dir)

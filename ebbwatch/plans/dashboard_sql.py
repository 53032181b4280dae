"""DuckDB reference SQL for the dashboard queries."""

from ebbwatch.plans.inputs_sql import (
    LIVE_EVENTS,
    LIVE_EVENTS_AFTER_INGEST,
    WATCHED_NAMES,
    WEEKLY_FEATURES,
    sql,
)


def _top_rows_sql(limit: int, order_by: str, source_sql: str) -> str:
    return f"""
        SELECT CAST(row_number() OVER (ORDER BY {order_by}) AS INTEGER) AS row_no, *
        FROM ({source_sql}) QUALIFY row_no <= {limit}
    """


def _feed_sql(events_sql: str) -> str:
    query = f"SELECT id, type AS event_type, repo_name, event_ts AS created_at FROM ({events_sql})"
    return _top_rows_sql(50, "created_at DESC NULLS FIRST, id DESC", query)


LATEST_WEEKS = _top_rows_sql(
    200,
    "week_start DESC, activity_score DESC, repo_name",
    f"SELECT repo_name, week_start, activity_score FROM ({WEEKLY_FEATURES})",
)

MOST_ACTIVE_REPOS = _top_rows_sql(
    10,
    "activity_score DESC, repo_name",
    f"""
    SELECT repo_name, CAST(sum(activity_score) AS BIGINT) AS activity_score
    FROM ({LATEST_WEEKS}) GROUP BY repo_name
    """,
)

LATEST_EVENTS = _feed_sql(LIVE_EVENTS)

LATEST_EVENTS_AFTER_INGEST = _feed_sql(LIVE_EVENTS_AFTER_INGEST)

PANEL_ENTRIES = sql(
    """
    SELECT 'weeks' AS panel, * RENAME (week_start AS ts) FROM weeks
    UNION ALL BY NAME SELECT 'top' AS panel, * FROM top
    UNION ALL BY NAME SELECT 'live' AS panel, * RENAME (created_at AS ts) FROM live
    """,
    weeks=LATEST_WEEKS,
    top=MOST_ACTIVE_REPOS,
    live=LATEST_EVENTS,
)

ACTIVITY_RANKING = sql(
    "SELECT *, rank() OVER (ORDER BY activity_score DESC) AS activity_rank FROM totals",
    totals=f"""
    SELECT repo_name, CAST(sum(activity_score) AS BIGINT) AS activity_score, count(*) AS weeks
    FROM ({WEEKLY_FEATURES}) GROUP BY repo_name
    """,
)

COVERAGE = sql(
    f"""
    SELECT (SELECT count(*) FROM stored_events) AS streamed_events,
           (SELECT count(*) FROM weekly) AS weekly_rows,
           (SELECT count(*) FROM ({WATCHED_NAMES})) AS watched_repos,
           count(*) AS repos_with_history,
           count(*) FILTER (is_full) AS repos_with_full_history
    FROM histories
    """,
    weekly=WEEKLY_FEATURES,
    histories="""
    SELECT count(*) = (SELECT count(DISTINCT week_start) FROM weekly) AS is_full
    FROM weekly GROUP BY repo_name
    """,
)

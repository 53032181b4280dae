"""DuckDB reference SQL for the data quality queries."""

from string import ascii_lowercase, ascii_uppercase

from ebbwatch.plans.inputs_sql import (
    ARCHIVED_EVENTS,
    BRONZE_EVENTS,
    VALIDATED_MESSAGES,
    COUNTED_EVENTS,
    DUMP_LINES,
    IS_COUNTABLE,
    IS_TRACKED,
    IS_WATCHED,
    LIVE_EVENTS,
    WATCHED_NAMES,
    WEEK,
    WEEKLY_FEATURES,
    sql,
)

LAYER_SIZES = f"""
    SELECT 'watchlist' AS layer, count(*) AS row_count FROM ({WATCHED_NAMES})
    UNION ALL SELECT 'bronze', count(*) FROM ({BRONZE_EVENTS})
    UNION ALL SELECT 'gold', count(*) FROM ({WEEKLY_FEATURES})
"""

LINES_BY_CLASS = sql(
    """
    SELECT file_name, count(*) AS line_count,
           count(*) FILTER (class = 'blank') AS blank,
           count(*) FILTER (class = 'corrupt') AS corrupt,
           count(*) FILTER (class = 'untracked') AS untracked,
           count(*) FILTER (class = 'unwatched') AS unwatched,
           count(*) FILTER (class = 'undated') AS undated,
           count(*) FILTER (class = 'dated') AS dated
    FROM classed GROUP BY file_name
    """,
    classed=rf"""
    SELECT file_name, CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
                           WHEN NOT is_object THEN 'corrupt'
                           WHEN ({IS_TRACKED}) IS NOT TRUE THEN 'untracked'
                           WHEN ({IS_WATCHED}) IS NOT TRUE THEN 'unwatched'
                           WHEN event_ts IS NULL THEN 'undated'
                           ELSE 'dated' END AS class
    FROM ({DUMP_LINES})
    """,
)

MISSING_HOURS = sql(
    """
    SELECT min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS missing_hours
    FROM absent GROUP BY run
    """,
    present=f"SELECT DISTINCT date_trunc('hour', dump_hour) AS hour FROM ({ARCHIVED_EVENTS})",
    span="SELECT unnest(range(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM present",
    absent="""
    SELECT hour, hour - to_hours(row_number() OVER (ORDER BY hour)) AS run
    FROM span ANTI JOIN present USING (hour)
    """,
)

IDS_BY_SOURCE = sql(
    """
    SELECT repo_name, week_start, count(*) FILTER (is_archived AND is_live) AS in_both,
           count(*) FILTER (is_live IS NULL) AS archive_only,
           count(*) FILTER (is_archived IS NULL) AS live_only
    FROM archived FULL JOIN live USING (repo_name, week_start, id) GROUP BY ALL
    """,
    archived=f"""
    SELECT DISTINCT repo_name, {WEEK} AS week_start, id, true AS is_archived
    FROM ({COUNTED_EVENTS}) WHERE id IS NOT NULL
    """,
    live=f"""
    SELECT repo_name, {WEEK} AS week_start, id, true AS is_live
    FROM ({LIVE_EVENTS}) WHERE {IS_COUNTABLE}
    """,
)

WATCHLIST_MATCHES = f"""
    SELECT name AS repo_name,
           (SELECT count(*) FROM archive_events WHERE repo.name = listed.name) AS archive_rows,
           (SELECT count(*) FROM archive_events
            WHERE repo.name <> listed.name
              AND translate(repo.name, '{ascii_uppercase}', '{ascii_lowercase}')
                = translate(listed.name, '{ascii_uppercase}', '{ascii_lowercase}')
           ) AS other_case_rows,
           (SELECT count(*) FROM stored_events s WHERE s.repo_name = name) AS live_rows,
           (SELECT count(*) FROM api_pages p WHERE p.repo_name = name) AS polls,
           (SELECT http_status FROM api_pages p WHERE p.repo_name = name
            ORDER BY poll_id DESC LIMIT 1) AS last_status
    FROM ({WATCHED_NAMES}) AS listed(name)
"""

BUSIEST_UNWATCHED_REPOS = f"""
    SELECT repo_name, count(*) AS event_count FROM ({ARCHIVED_EVENTS})
    WHERE {IS_TRACKED} AND repo_name IS NOT NULL AND NOT {IS_WATCHED}
    GROUP BY repo_name QUALIFY count(*) >= 0.0015 * sum(count(*)) OVER ()
"""

DUPLICATE_MESSAGES = sql(
    """
    SELECT id, count(seq) AS copies, min(seq) AS first_seq, max(seq) AS last_seq,
           bool_or(seq IS NULL) AS already_stored,
           count(DISTINCT (type, repo_name, event_ts)) AS versions
    FROM sightings GROUP BY id HAVING count(*) > 1
    """,
    sightings=f"""
    SELECT id, type, repo_name, event_ts, seq FROM ({VALIDATED_MESSAGES}) WHERE reason IS NULL
    UNION ALL
    SELECT id, type, repo_name, event_ts, NULL FROM ({LIVE_EVENTS})
    """,
)

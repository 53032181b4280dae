"""DuckDB reference SQL for the archive queries."""

from ebbwatch.plans.inputs_sql import (
    BRONZE_EVENTS,
    DUMP_LINES,
    IS_COUNTABLE,
    IS_TRACKED,
    IS_WATCHED,
    LIVE_EVENTS,
    counts,
    features,
    sql,
)

SCANNED_EVENTS = f"""
    SELECT id_text AS id, type, repo_name, actor_login, time_text AS created_at,
           nullif(CAST(doc -> '$.payload' AS VARCHAR), 'null') AS payload
    FROM ({DUMP_LINES}) WHERE is_object
"""

FEATURES_OF_DUMPS = features(counts(f"FROM ({DUMP_LINES}) WHERE {IS_COUNTABLE}"))

BRONZE_OF_ARCHIVE = f"""
    SELECT repo_name, type, event_ts, CAST(event_ts AS DATE) AS event_date, actor_login, payload, id
    FROM ({BRONZE_EVENTS})
"""

BRONZE_OF_DUMPS = f"""
    SELECT repo_name, type, event_ts, CAST(event_ts AS DATE) AS event_date, actor_login, id
    FROM ({DUMP_LINES}) WHERE {IS_TRACKED} AND {IS_WATCHED}
"""

RETENTION_REPORT = sql(
    """
    SELECT type, count(*) AS rows_before, count(*) FILTER (expired) AS rows_removed,
           count(*) FILTER (expired IS NOT TRUE) AS rows_kept,
           CAST(min(event_ts) FILTER (NOT expired) AS DATE) AS oldest_kept
    FROM bronze GROUP BY type
    """,
    bronze=f"SELECT *, event_ts < TIMESTAMP '2025-01-02' AS expired FROM ({BRONZE_EVENTS})",
)

BACKFILLED_RAW_TABLE = sql(
    """
    SELECT id, type AS event_type, repo_name, event_ts AS created_at, payload, false AS inserted
    FROM stored
    UNION ALL
    SELECT id, type, repo_name, event_ts, line, true FROM candidates ANTI JOIN stored USING (id)
    """,
    stored=LIVE_EVENTS,
    candidates=f"""
    FROM ({DUMP_LINES})
    WHERE id IS NOT NULL AND {IS_TRACKED} AND {IS_WATCHED}
      AND (time_text IS NULL OR event_ts IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line) = 1
    """,
)

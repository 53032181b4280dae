"""DuckDB reference SQL for the live pipeline queries."""

from ebbwatch.plans.inputs_sql import (
    VALIDATED_MESSAGES,
    DEDUPLICATED_MESSAGES,
    IS_TRACKED,
    LIVE_EVENTS_AFTER_INGEST,
    WATCHED_NAMES,
    with_json_fields,
    sql,
    utc,
)

_VALID_PAGES = f"""
    SELECT poll_id, cycle_no, repo_name AS polled_repo, {utc("api_pages.fetched_at")} AS fetched_at,
           json_extract(TRY_CAST(body AS JSON), '$[*]') AS items
    FROM api_pages WHERE http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
"""

_ELEMENTS = with_json_fields(
    f"""
    SELECT * EXCLUDE (items), CAST(unnest(items) AS VARCHAR) AS value,
           CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS element_no
    FROM ({_VALID_PAGES})
    """,
    "value",
)

_PUBLISHED_ELEMENTS = f"""
    FROM ({_ELEMENTS}) WHERE polled_repo IN ({WATCHED_NAMES}) AND id_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_text ORDER BY poll_id, element_no) = 1
        AND {IS_TRACKED}
"""

PAGE_ELEMENTS = f"""
    SELECT poll_id, element_no, polled_repo, fetched_at, id_text AS id, type AS event_type,
           repo_name, event_ts AS created_at
    FROM ({_ELEMENTS})
"""

PAGE_OVERLAP = sql(
    """
    SELECT poll_id, polled_repo AS repo_name, previous_poll_id, elements,
           CAST(len(ids) - shared AS INTEGER) AS new_ids,
           elements >= 100 AND previous_poll_id IS NOT NULL AND shared = 0 AS possible_loss
    FROM compared
    """,
    good=f"""
    SELECT poll_id, polled_repo, CAST(len(items) AS INTEGER) AS elements,
           list_distinct([item ->> '$.id' FOR item IN items]) AS ids
    FROM ({_VALID_PAGES})
    """,
    compared="""
    SELECT *, lag(poll_id) OVER polls AS previous_poll_id,
           len(list_intersect(ids, coalesce(lag(ids) OVER polls, []))) AS shared
    FROM good WINDOW polls AS (PARTITION BY polled_repo ORDER BY poll_id)
    """,
)

CYCLE_COUNTS = sql(
    """
    SELECT cycle_no, count(*) AS polls, count(*) FILTER (http_status = 404) AS not_found,
           count(*) FILTER (is_limited) AS rate_limited,
           count(*) FILTER ((is_good OR is_limited OR http_status = 404) IS NOT TRUE) AS failed,
           CAST(sum(if(is_limited, coalesce(retry_after, 30), 0)) AS BIGINT) AS wait_seconds,
           (SELECT count(*) FROM sent WHERE sent.cycle_no = requests.cycle_no) AS published
    FROM requests GROUP BY cycle_no
    """,
    sent=_PUBLISHED_ELEMENTS,
    requests=f"""
    SELECT *, http_status IN (403, 429) AS is_limited,
           poll_id IN (SELECT poll_id FROM ({_VALID_PAGES})) AS is_good
    FROM api_pages
    """,
)

RELAYED_MESSAGES = f"""
    SELECT id_text AS id, type AS event_type, repo_name, time_text AS created_at, value
    FROM ({_PUBLISHED_ELEMENTS})
"""

EVENTS_ADDED_FROM_PAGES = f"""
    SELECT id, type AS event_type, repo_name, event_ts AS created_at
    FROM ({_PUBLISHED_ELEMENTS}) ANTI JOIN stored_events USING (id)
    WHERE id IS NOT NULL AND coalesce(json_type(doc, '$.repo'), 'OBJECT') = 'OBJECT'
      AND (time_text IS NULL OR event_ts IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY poll_id, element_no) = 1
"""

INGESTED_EVENTS = f"""
    SELECT id, type AS event_type, repo_name, event_ts AS created_at, value AS payload
    FROM ({DEDUPLICATED_MESSAGES})
"""

RAW_TABLE_AFTER_INGEST = f"""
    SELECT id, type AS event_type, repo_name, event_ts AS created_at, payload
    FROM ({LIVE_EVENTS_AFTER_INGEST})
"""

QUARANTINED_MESSAGES = f"""
    SELECT seq, arrived_at, value, reason FROM ({VALIDATED_MESSAGES}) WHERE reason IS NOT NULL
"""

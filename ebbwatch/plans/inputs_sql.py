"""The derived layers in DuckDB SQL, as building blocks for the other ``*_sql`` modules.

The statements expect a view for each table of a capture. They return timezone-naive UTC
timestamps and favour readability over performance.
"""


def sql(select: str, **ctes: str) -> str:
    """Prefix a SELECT statement with a WITH clause defining the given CTEs."""
    cte_definitions = ",\n".join(f"{name} AS ({body})" for name, body in ctes.items())
    return f"WITH RECURSIVE {cte_definitions}\n{select.strip()}"


def utc(column: str) -> str:
    return f"timezone('UTC', {column})"


def parse_timestamp(expr: str) -> str:
    naive_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '{naive_pattern}') THEN TRY_CAST({expr} AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '{naive_pattern}(Z|[+-]\d\d(:?\d\d)?)')
        THEN timezone('UTC', TRY_CAST({expr} AS TIMESTAMPTZ)) END"""


def number(expr: str) -> str:
    return rf"if(regexp_full_match({expr}, ' *[+-]?\d+ *'), TRY_CAST({expr} AS BIGINT), NULL)"


def json_integer(expr: str, path: str) -> str:
    value = f"CAST(TRY_CAST({expr} AS JSON) -> '{path}' AS VARCHAR)"
    return number(value)


def with_json_fields(source_sql: str, column: str) -> str:
    """Build a query that adds the event fields parsed from the JSON in ``column``."""
    return sql(
        f"""
        SELECT *, {number("id_text")} AS id, {parse_timestamp("time_text")} AS event_ts FROM fields
        """,
        docs=f"SELECT *, CASE WHEN json_valid({column}) THEN {column} END AS doc FROM ({source_sql})",
        fields="""
        SELECT *, json_type(doc) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
               doc ->> '$.id' AS id_text, doc ->> '$.type' AS type,
               doc ->> '$.repo.name' AS repo_name, doc ->> '$.actor.login' AS actor_login,
               doc ->> '$.created_at' AS time_text
        FROM docs
        """,
    )


def counts(events_sql: str) -> str:
    return f"""
        SELECT repo_name, {WEEK} AS week_start, {TYPE_COUNTS} FROM ({events_sql}) GROUP BY ALL
    """


def features(weekly_counts_sql: str) -> str:
    return f"""
        SELECT *, avg(push_count) OVER earlier AS push_count_4wk_avg,
               avg(star_count) OVER earlier AS star_count_4wk_avg,
               push_count + 2 * pr_count + issue_count AS activity_score,
               push_count - coalesce(avg(push_count) OVER earlier, 0) AS momentum_delta
        FROM ({weekly_counts_sql})
        WINDOW earlier AS (
            PARTITION BY repo_name ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
        )
    """


def union_with_archive(events_sql: str) -> str:
    """Union the counted archive events with countable ``events_sql`` rows that have new ids."""
    return sql(
        f"""
        SELECT repo_name, type, event_ts, id FROM counted
        UNION ALL
        SELECT repo_name, type, event_ts, id FROM added
        WHERE {IS_COUNTABLE} AND NOT EXISTS (FROM counted WHERE counted.id = added.id)
        """,
        counted=COUNTED_EVENTS,
        added=events_sql,
    )


AS_OF = "TIMESTAMP '2025-03-10'"
WEEK = "CAST(date_trunc('week', event_ts) AS TIMESTAMP)"

TYPE_COUNTS = """
    count(*) FILTER (type = 'PushEvent') AS push_count,
    count(*) FILTER (type = 'WatchEvent') AS star_count,
    count(*) FILTER (type = 'ForkEvent') AS fork_count,
    count(*) FILTER (type = 'IssuesEvent') AS issue_count,
    count(*) FILTER (type = 'PullRequestEvent') AS pr_count,
    count(*) FILTER (type = 'CreateEvent') AS create_count,
    count(*) FILTER (type = 'IssueCommentEvent') AS comment_count
"""

LISTED_NAMES = r"""
    SELECT regexp_replace(line, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS repo_name,
           count(*) AS times_listed
    FROM watchlist_lines WHERE repo_name <> '' GROUP BY ALL
"""
WATCHED_NAMES = f"SELECT repo_name FROM ({LISTED_NAMES})"

IS_TRACKED = """type IN ('PushEvent', 'WatchEvent', 'ForkEvent', 'IssuesEvent',
    'PullRequestEvent', 'CreateEvent', 'IssueCommentEvent')"""
IS_WATCHED = f"repo_name IN ({WATCHED_NAMES})"
IS_COUNTABLE = f"{IS_TRACKED} AND {IS_WATCHED} AND event_ts IS NOT NULL"

ARCHIVED_EVENTS = f"""
    SELECT repo.name AS repo_name, repo.id AS repo_id, type, {parse_timestamp("created_at")} AS event_ts,
           actor.login AS actor_login, payload, {number("archive_events.id")} AS id,
           {utc("archive_events.dump_hour")} AS dump_hour
    FROM archive_events
"""
BRONZE_EVENTS = f"FROM ({ARCHIVED_EVENTS}) WHERE {IS_TRACKED} AND {IS_WATCHED}"
COUNTED_EVENTS = f"FROM ({ARCHIVED_EVENTS}) WHERE {IS_COUNTABLE}"
DUMP_LINES = with_json_fields("FROM archive_lines", "line")

LIVE_EVENTS = f"""
    SELECT id, event_type AS type, repo_name, {utc("created_at")} AS event_ts, payload
    FROM stored_events
"""

VALIDATED_MESSAGES = sql(
    """
    SELECT *, CASE WHEN NOT is_object THEN 'bad_json'
                   WHEN id IS NULL THEN 'bad_id'
                   WHEN json_type(doc, '$.repo') <> 'OBJECT' THEN 'bad_repo'
                   WHEN time_text IS NOT NULL AND event_ts IS NULL THEN 'bad_timestamp'
              END AS reason
    FROM messages
    """,
    messages=with_json_fields(
        f"SELECT * REPLACE ({utc('arrived_at')} AS arrived_at) FROM topic_messages",
        "value",
    ),
)
DEDUPLICATED_MESSAGES = f"""
    FROM ({VALIDATED_MESSAGES}) WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
"""
LAST_ARRIVAL = f"(SELECT {utc('max(arrived_at)')} FROM topic_messages)"

LIVE_EVENTS_AFTER_INGEST = f"""
    {LIVE_EVENTS}
    UNION ALL
    SELECT id, type, repo_name, event_ts, value FROM ({DEDUPLICATED_MESSAGES})
    WHERE id NOT IN (SELECT id FROM stored_events)
"""

WEEKLY_FEATURES = features(counts(COUNTED_EVENTS))


def calendar(
    events_sql: str, last_week: str = "(SELECT max(week_start) FROM active)"
) -> str:
    """Build a weekly features query, zero-filling missing weeks through ``last_week``."""
    zero_filled_counts = sql(
        """
        SELECT repo_name, week_start, coalesce(COLUMNS('.*_count'), 0) AS '\\0'
        FROM weeks LEFT JOIN active USING (repo_name, week_start)
        """,
        active=counts(events_sql),
        weeks=f"""
        SELECT repo_name,
               unnest(generate_series(min(week_start), {last_week}, INTERVAL 7 DAY)) AS week_start
        FROM active GROUP BY repo_name
        """,
    )
    return features(zero_filled_counts)


CALENDAR_FEATURES = calendar(COUNTED_EVENTS)

"""DuckDB SQL equivalents of the decline signal queries."""

from ebbwatch.plans.inputs_sql import (
    ARCHIVED_EVENTS,
    AS_OF,
    CALENDAR_FEATURES,
    COUNTED_EVENTS,
    DEDUPLICATED_MESSAGES,
    IS_TRACKED,
    LAST_ARRIVAL,
    LIVE_EVENTS,
    TYPE_COUNTS,
    WATCHED_NAMES,
    calendar,
    sql,
)

_STREAMED_EVENTS = f"""
    FROM ({DEDUPLICATED_MESSAGES}) WHERE {IS_TRACKED} AND repo_name IS NOT NULL AND event_ts IS NOT NULL
"""


def _momentum_sql(events_sql: str, as_of: str) -> str:
    return sql(
        """
        SELECT repo_name, coalesce(pushes, 0) AS live_pushes,
               live_pushes * 168 / 72 AS weekly_pace, baseline,
               weekly_pace - coalesce(baseline, 0) AS momentum
        FROM watched LEFT JOIN baselines USING (repo_name) LEFT JOIN recent USING (repo_name)
        """,
        watched=WATCHED_NAMES,
        baselines=f"""
        SELECT repo_name, avg(push_count) AS baseline
        FROM ({calendar(COUNTED_EVENTS, "TIMESTAMP '2025-02-24'")})
        WHERE week_start >= TIMESTAMP '2025-02-03' GROUP BY repo_name
        """,
        recent=f"""
        SELECT repo_name, count(*) AS pushes FROM ({events_sql})
        WHERE type = 'PushEvent' AND event_ts >= {as_of} - INTERVAL 72 HOUR AND event_ts < {as_of}
        GROUP BY repo_name
        """,
    )


INACTIVE_STREAKS = sql(
    """
    SELECT repo_name, min(week_start) AS first_week, max(week_start) AS last_week,
           count(*) AS weeks, max(week_start) < (SELECT max(week_start) FROM filled) AS revived
    FROM quiet GROUP BY repo_name, run
    """,
    filled=CALENDAR_FEATURES,
    quiet="""
    SELECT *, week_start - INTERVAL 7 DAY
              * row_number() OVER (PARTITION BY repo_name ORDER BY week_start) AS run
    FROM filled WHERE activity_score = 0
    """,
)

DEVIATION_FROM_BASELINE = sql(
    """
    SELECT * EXCLUDE (scores), list_avg(scores) AS baseline_mean,
           list_stddev_samp(scores) AS baseline_stddev,
           (activity_score - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
    FROM earlier WHERE len(scores) = 4
    """,
    earlier=f"""
    SELECT repo_name, week_start, activity_score, list(activity_score) OVER (
        PARTITION BY repo_name ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ) AS scores
    FROM ({CALENDAR_FEATURES})
    """,
)

LEVEL_AND_SLOPE = f"""
    SELECT repo_name, count(*) AS weeks, avg(activity_score) AS mean_score,
           if(count(*) > 1, regr_slope(activity_score, epoch_ms(week_start) // 604800000), NULL)
               AS slope
    FROM ({CALENDAR_FEATURES}) GROUP BY repo_name
"""

WARNING_LEAD_TIME = sql(
    """
    SELECT repo_name, silent_from,
           min(week_start) FILTER (
               momentum_delta < 0
               AND week_start < silent_from AND week_start >= silent_from - INTERVAL 28 DAY
           ) AS first_warning,
           CAST(date_diff('day', first_warning, silent_from) // 7 AS INTEGER) AS lead_weeks
    FROM silent JOIN filled USING (repo_name) GROUP BY repo_name, silent_from
    """,
    filled=CALENDAR_FEATURES,
    silent=f"""
    SELECT repo_name, first_week AS silent_from FROM ({INACTIVE_STREAKS})
    WHERE NOT revived AND weeks >= 4
      AND repo_name IN (SELECT repo_name FROM filled WHERE activity_score > 0)
    """,
)

RECENT_COUNTS = f"""
    SELECT repo_name, window_hours, {TYPE_COUNTS},
           push_count + 2 * pr_count + issue_count AS activity_score
    FROM (SELECT *, unnest([24, 72]) AS window_hours FROM ({LIVE_EVENTS}))
    WHERE {IS_TRACKED} AND repo_name IS NOT NULL
      AND event_ts >= {AS_OF} - to_hours(window_hours) AND event_ts < {AS_OF}
    GROUP BY repo_name, window_hours
"""

MOMENTUM_OF_STORED_EVENTS = _momentum_sql(LIVE_EVENTS, AS_OF)

MOMENTUM_OF_TOPIC = f"""
    SELECT repo_name, {LAST_ARRIVAL} AS as_of, live_pushes, baseline, momentum
    FROM ({_momentum_sql(DEDUPLICATED_MESSAGES, LAST_ARRIVAL)})
"""

LAST_ACTIVITY = sql(
    f"""
    SELECT repo_name, max(event_ts) AS last_event_at,
           max(event_ts) FILTER (type = 'PushEvent') AS last_push_at,
           max(event_ts) FILTER (type = 'ReleaseEvent') AS last_release_at,
           date_sub('day', last_push_at, {AS_OF}) AS days_since_push
    FROM watched LEFT JOIN (FROM sightings WHERE event_ts < {AS_OF}) USING (repo_name)
    GROUP BY repo_name
    """,
    watched=WATCHED_NAMES,
    sightings=f"{ARCHIVED_EVENTS} UNION ALL BY NAME {LIVE_EVENTS}",
)

RELEASE_GAPS = sql(
    f"""
    SELECT repo_name, count(*) AS release_days, max(day) AS last_release_on,
           avg(gap) AS mean_gap_days,
           CAST(CAST({AS_OF} AS DATE) - max(day) AS INTEGER) AS days_since_release,
           release_days >= 3 AND days_since_release > 3 * mean_gap_days AS overdue
    FROM gaps GROUP BY repo_name
    """,
    days=f"""
    SELECT DISTINCT repo_name, CAST(event_ts AS DATE) AS day
    FROM ({ARCHIVED_EVENTS} UNION ALL BY NAME {LIVE_EVENTS})
    WHERE type = 'ReleaseEvent' AND event_ts < {AS_OF} AND repo_name IN ({WATCHED_NAMES})
    """,
    gaps="SELECT *, day - lag(day) OVER (PARTITION BY repo_name ORDER BY day) AS gap FROM days",
)

SLIDING_WINDOW_COUNTS = sql(
    """
    SELECT repo_name, window_start, window_start + INTERVAL 72 HOUR AS window_end, event_count,
           push_count, star_count, push_count + 2 * pr_count + issue_count AS activity_score
    FROM totals
    """,
    windowed=f"""
    SELECT *, CAST(date_trunc('day', event_ts) AS TIMESTAMP) - to_days(unnest([0, 1, 2]))
              AS window_start
    FROM ({_STREAMED_EVENTS})
    """,
    totals=f"""
    SELECT repo_name, window_start, count(*) AS event_count, {TYPE_COUNTS}
    FROM windowed GROUP BY ALL
    """,
)

INACTIVITY_GAPS = f"""
    SELECT repo_name, event_ts AS silent_from,
           lead(event_ts) OVER (PARTITION BY repo_name ORDER BY event_ts) AS silent_until
    FROM (SELECT DISTINCT repo_name, event_ts FROM ({_STREAMED_EVENTS}))
    QUALIFY coalesce(silent_until, {LAST_ARRIVAL}) > silent_from + INTERVAL 72 HOUR
"""

"""DuckDB reference SQL for the feature queries."""

from ebbwatch.plans.inputs_sql import (
    COUNTED_EVENTS,
    DUMP_LINES,
    DEDUPLICATED_MESSAGES,
    IS_COUNTABLE,
    LIVE_EVENTS,
    WEEKLY_FEATURES,
    union_with_archive,
    counts,
    features,
    sql,
)

_DEDUPLICATED_EVENTS = f"""
    FROM ({COUNTED_EVENTS})
    QUALIFY id IS NULL
         OR row_number() OVER (PARTITION BY id ORDER BY dump_hour, event_ts, type, repo_name) = 1
"""
DEDUPLICATED_FEATURES = features(counts(_DEDUPLICATED_EVENTS))

FEATURES_WITH_LIVE_EVENTS = features(counts(union_with_archive(LIVE_EVENTS)))

FEATURES_WITH_TOPIC = features(counts(union_with_archive(DEDUPLICATED_MESSAGES)))

FEATURES_WITH_DUMPS = sql(
    """
    SELECT merged.*, CASE WHEN stored.repo_name IS NULL THEN 'inserted'
                          WHEN merged IS DISTINCT FROM stored THEN 'updated'
                          ELSE 'unchanged' END AS outcome
    FROM merged LEFT JOIN stored
      ON merged.repo_name = stored.repo_name AND merged.week_start = stored.week_start
    """,
    stored=WEEKLY_FEATURES,
    merged=features(counts(union_with_archive(DUMP_LINES))),
)

_EVENTS_OF_DUMPS_AND_TOPIC = sql(
    f"""
    FROM archived UNION ALL
    SELECT repo_name, type, event_ts, id FROM streamed ANTI JOIN archived USING (id)
    WHERE {IS_COUNTABLE}
    """,
    archived=union_with_archive(DUMP_LINES),
    streamed=DEDUPLICATED_MESSAGES,
)
FEATURES_WITH_DUMPS_AND_TOPIC = features(counts(_EVENTS_OF_DUMPS_AND_TOPIC))

CONTROL_TOTALS = f"""
    SELECT week_start, count(*) AS repos, CAST(sum(push_count) AS BIGINT) AS push_count,
           CAST(sum(activity_score) AS BIGINT) AS activity_score,
           count(*) FILTER (push_count_4wk_avg IS NULL) AS new_repos,
           min(momentum_delta) AS min_momentum
    FROM ({WEEKLY_FEATURES}) GROUP BY week_start
"""

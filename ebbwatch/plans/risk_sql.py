"""DuckDB SQL for labels, rule-based alerts and drift. Model predictions have no SQL equivalent."""

from ebbwatch.plans.inputs_sql import (
    AS_OF,
    CALENDAR_FEATURES,
    DUMP_LINES,
    WEEK,
    union_with_archive,
    calendar,
    sql,
)
from ebbwatch.schemas import FEATURES

_LABELLED_WEEKS = f"""
    SELECT *, lead(activity_score, 1) OVER history + lead(activity_score, 2) OVER history
              + lead(activity_score, 3) OVER history + lead(activity_score, 4) OVER history
              AS future_activity,
           CAST(future_activity = 0 AS INTEGER) AS label
    FROM ({CALENDAR_FEATURES}) WINDOW history AS (PARTITION BY repo_name ORDER BY week_start)
"""

WEEK_LABELS = f"""
    SELECT repo_name, week_start, activity_score, future_activity, label FROM ({_LABELLED_WEEKS})
"""

RULE_METRICS = sql(
    """
    SELECT *, (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
           tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
           2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
    FROM confusion
    """,
    rules="SELECT unnest(['negative_momentum', 'zero_activity', 'always']) AS rule_name",
    flags=f"""
    SELECT label, unnest(['negative_momentum', 'zero_activity', 'always']) AS rule_name,
           unnest([momentum_delta < 0, activity_score = 0, true]) AS flagged
    FROM ({_LABELLED_WEEKS})
    """,
    confusion="""
    SELECT rule_name, count(*) FILTER (flagged AND label = 1) AS tp,
           count(*) FILTER (flagged AND label = 0) AS fp,
           count(*) FILTER (NOT flagged AND label = 1) AS fn,
           count(*) FILTER (NOT flagged AND label = 0) AS tn
    FROM rules LEFT JOIN flags USING (rule_name) GROUP BY rule_name
    """,
)

FEATURE_DRIFT = sql(
    """
    SELECT week_start, feature,
           (SELECT avg(value) FROM training t WHERE t.feature = gaps.feature) AS training_mean,
           any_value(week_mean) AS week_mean, max(abs(week_share - training_share)) AS distance
    FROM gaps GROUP BY week_start, feature
    """,
    cells=f"""
    SELECT week_start, label, unnest({list(FEATURES)}) AS feature,
           coalesce(unnest(CAST([{", ".join(FEATURES)}] AS DOUBLE[])), 0) AS value
    FROM ({_LABELLED_WEEKS})
    """,
    training="FROM cells WHERE label IS NOT NULL",
    levels="SELECT DISTINCT feature, round(value, 6) AS x FROM cells",
    gaps="""
    FROM (
        SELECT week_start, feature, x, avg(value) AS week_mean,
               avg(CAST(round(value, 6) <= x AS INTEGER)) AS week_share
        FROM cells JOIN levels USING (feature) WHERE label IS NULL GROUP BY ALL
    ) LEFT JOIN (
        SELECT feature, x, avg(CAST(round(value, 6) <= x AS INTEGER)) AS training_share
        FROM training JOIN levels USING (feature) GROUP BY ALL
    ) USING (feature, x)
    """,
)

_SCORED_WEEK = f"{AS_OF} - INTERVAL 7 DAY"
FEATURES_AND_SIZES_AFTER_REFRESH = sql(
    f"""
    SELECT repo_name, weekly_rows, bronze_rows, activity_score, momentum_delta
    FROM ({calendar("FROM merged", _SCORED_WEEK)}) JOIN sizes USING (repo_name)
    WHERE week_start = {_SCORED_WEEK}
    """,
    merged=union_with_archive(DUMP_LINES),
    sizes=f"""
    SELECT repo_name, count(DISTINCT {WEEK}) AS weekly_rows,
           count(*) FILTER (event_ts >= {AS_OF} - INTERVAL 60 DAY) AS bronze_rows
    FROM merged GROUP BY repo_name
    """,
)

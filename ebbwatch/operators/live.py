"""Live metrics: recent activity and how it compares with each repo's history.

Events use the flat bronze schema. The current time is always a parameter, never the wall clock.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.activity import (
    activity_score,
    momentum,
    type_counts,
    weekly_rate,
)
from ebbwatch.functions.times import (
    DAY,
    WEEK,
    as_utc,
    get_week_start,
    periods_between,
    utc_date,
    week_start,
    within_hours_before,
)
from ebbwatch.operators.events import filter_dated, filter_tracked
from ebbwatch.operators.watchlist import Watchlist
from ebbwatch.schemas import BASELINE_WEEKS, PUSH, RELEASE

LIVE_HOURS = 72
INDICATOR_HOURS = (24, LIVE_HOURS)
WINDOW_COUNTS = ("event_count", "push_count", "star_count", "activity_score")


def recent_activity(
    events: DataFrame, as_of: datetime, hours: Sequence[int] = INDICATOR_HOURS
) -> DataFrame:
    """Compute per-repo counts and activity scores for each window of ``hours`` before ``as_of``."""
    event_ts = F.col("event_ts")
    end = F.lit(as_utc(as_of))
    return (
        filter_tracked(events)
        .filter(
            F.col("repo_name").isNotNull()
            & within_hours_before(event_ts, end, max(hours))
        )
        .withColumn("window_hours", F.explode(F.lit(sorted(set(hours)))))
        .filter(within_hours_before(event_ts, end, F.col("window_hours")))
        .groupBy("repo_name", "window_hours")
        .agg(*type_counts())
        .withColumn("activity_score", activity_score())
    )


def window_counts(events: DataFrame, hours: int = LIVE_HOURS) -> DataFrame:
    """Count events per repo over sliding windows of ``hours`` that start daily at midnight UTC."""
    return (
        filter_dated(filter_tracked(events))
        .filter(F.col("repo_name").isNotNull())
        .groupBy("repo_name", F.window("event_ts", f"{hours} hours", "24 hours"))
        .agg(F.count("*").alias("event_count"), *type_counts())
        .withColumn("activity_score", activity_score())
        .select(
            "repo_name",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *WINDOW_COUNTS,
        )
    )


def baseline_start(
    as_of: datetime, hours: int = LIVE_HOURS, weeks: int = BASELINE_WEEKS
) -> datetime:
    """Return the start of the last complete ``weeks`` before the live window."""
    return get_week_start(as_utc(as_of) - timedelta(hours=hours)) - timedelta(
        weeks=weeks
    )


def push_baselines(
    history: DataFrame,
    watchlist: Watchlist,
    start: datetime,
    weeks: int = BASELINE_WEEKS,
) -> DataFrame:
    """Compute each watched repo's ``baseline``: mean weekly pushes over ``weeks`` from ``start``.

    Inactive weeks count as 0, but weeks before the repo's first tracked event are excluded.
    If no weeks remain, the baseline is null.
    """
    start = get_week_start(start)
    end = start + timedelta(weeks=weeks)
    push_count = F.count_if((F.col("type") == PUSH) & (F.col("event_ts") >= start))
    first_week = F.greatest(week_start(F.min("event_ts")), F.lit(start))
    baselines = (
        filter_tracked(history)
        .filter(F.col("event_ts") < end)
        .groupBy("repo_name")
        .agg(
            (push_count / periods_between(first_week, F.lit(end), WEEK)).alias(
                "baseline"
            )
        )
    )
    return watchlist.names().join(watchlist.keep(baselines), "repo_name", "left")


def live_momentum(
    baselines: DataFrame, events: DataFrame, as_of: Column, hours: int = LIVE_HOURS
) -> DataFrame:
    """Compute each repo's weekly push rate over ``hours`` before ``as_of``, minus its baseline."""
    push_counts = (
        events.filter(
            (F.col("type") == PUSH)
            & within_hours_before(F.col("event_ts"), as_of, hours)
        )
        .groupBy("repo_name")
        .agg(F.count("*").alias("live_pushes"))
    )
    live_pushes = F.coalesce("live_pushes", F.lit(0))
    push_rate = weekly_rate(live_pushes, hours)
    return baselines.join(push_counts, "repo_name", "left").select(
        "repo_name",
        live_pushes.alias("live_pushes"),
        push_rate.alias("weekly_pace"),
        "baseline",
        momentum(push_rate, F.col("baseline")).alias("momentum"),
    )


def last_activity(
    events: DataFrame, watchlist: Watchlist, as_of: datetime
) -> DataFrame:
    """Return each watched repo's latest event, push and release timestamps before ``as_of``."""
    event_ts = F.col("event_ts")
    as_of_ts = F.lit(as_utc(as_of))
    latest = (
        events.filter(event_ts < as_of_ts)
        .groupBy("repo_name")
        .agg(
            F.max(event_ts).alias("last_event_at"),
            F.max(F.when(F.col("type") == PUSH, event_ts)).alias("last_push_at"),
            F.max(F.when(F.col("type") == RELEASE, event_ts)).alias("last_release_at"),
        )
    )
    repos = watchlist.names().join(watchlist.keep(latest), "repo_name", "left")
    return repos.withColumn(
        "days_since_push", periods_between("last_push_at", as_of_ts, DAY)
    )


def release_cadence(
    events: DataFrame, watchlist: Watchlist, as_of: datetime, tolerance: float = 3.0
) -> DataFrame:
    """Compute each watched repo's mean release gap and whether its next release is ``overdue``.

    A release is overdue after ``tolerance`` times the mean gap. Releases on the same day count
    once, and a repo needs at least three release days for the mean to be meaningful.
    """
    as_of = as_utc(as_of)
    release_days = (
        filter_tracked(events, [RELEASE])
        .filter(F.col("event_ts") < as_of)
        .select("repo_name", utc_date("event_ts").alias("day"))
        .distinct()
    )
    mean_gap = F.try_divide(F.datediff(F.max("day"), F.min("day")), F.count("*") - 1)
    repos = release_days.groupBy("repo_name").agg(
        F.count("*").alias("release_days"),
        F.max("day").alias("last_release_on"),
        mean_gap.alias("mean_gap_days"),
        F.datediff(F.lit(as_of.date()), F.max("day")).alias("days_since_release"),
    )
    is_late = F.col("days_since_release") > F.col("mean_gap_days") * tolerance
    return watchlist.keep(repos).withColumn(
        "overdue", (F.col("release_days") >= 3) & is_late
    )

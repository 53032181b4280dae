"""Approximate distinct counts and percentiles, using sketches that stay small at any group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.times import periods_between, utc_date, week_start
from ebbwatch.operators.events import filter_dated, filter_tracked
from ebbwatch.operators.messages import deduplicate_messages, validate_messages
from ebbwatch.operators.watchlist import Watchlist

ACTOR_SKETCHES_SCHEMA = "repo_name string, week_start timestamp, actors binary"

# 2^14 registers: at most about 16 KB per sketch, with a standard error under 1%.
_SKETCH_BITS = 14
# A percentile's rank error is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 2000


def actor_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of actor logins per repo and week from flattened events."""
    # Hash the login first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("actor_login"), _SKETCH_BITS)
    return (
        filter_dated(events)
        .filter(F.col("actor_login").isNotNull())
        .groupBy("repo_name", week_start("event_ts").alias("week_start"))
        .agg(sketch.alias("actors"))
    )


def estimate_community_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct logins per repo, per week and overall by merging weekly sketches."""
    grains = {
        "repo": F.col("repo_name"),
        "week": utc_date("week_start").cast("string"),
        "all": F.lit("all"),
    }
    return (
        sketches.withColumns(grains)
        .unpivot("actors", list(grains), "grain", "group_key")
        .groupBy("grain", "group_key")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("actors")).alias("actors"))
    )


def activity_quantiles(weekly: DataFrame) -> DataFrame:
    """Compute the number of active repos and their activity score percentiles per week."""
    percentiles = _percentiles("activity_score", (10, 50, 90, 99))
    return weekly.groupBy("week_start").agg(F.count("*").alias("repos"), *percentiles)


def arrival_lag(messages: DataFrame) -> DataFrame:
    """Compute lag percentiles per arrival date, in seconds from an event to its first message."""
    return (
        deduplicate_messages(validate_messages(messages), "arrived_at")
        .filter(F.col("created_at").isNotNull())
        .withColumn("lag", periods_between("created_at", "arrived_at", 1))
        .groupBy(utc_date("arrived_at").alias("arrival_date"))
        .agg(
            F.count("*").alias("event_count"),
            *_percentiles("lag", (50, 90, 99)),
            F.max("lag").alias("max_lag"),
        )
    )


def watchlist_candidates(
    archive_events: DataFrame, watchlist: Watchlist, min_share: float = 0.0015
) -> DataFrame:
    """Return the unwatched repos with at least ``min_share`` of all unwatched tracked events.

    The counts are exact. Each task pre-aggregates its events, so only partial counts are shuffled.
    """
    repos = (
        filter_tracked(archive_events)
        .filter(F.col("repo.name").isNotNull())
        .groupBy(F.col("repo.name").alias("repo_name"))
        .agg(F.count("*").alias("event_count"))
        .join(watchlist.names(), "repo_name", "left_anti")
    )
    total = repos.select(F.sum("event_count")).scalar()
    return repos.filter(F.col("event_count") >= total * min_share)


def _percentiles(column: str, percents: Sequence[int]) -> list[Column]:
    values = F.percentile_approx(
        column, [p / 100 for p in percents], _PERCENTILE_ACCURACY
    )
    return [values[i].alias(f"p{percent}") for i, percent in enumerate(percents)]

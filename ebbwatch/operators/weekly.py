"""Weekly counts per repo and the features derived from them.

Events are pre-aggregated before any shuffle. After that, a repo has one row per week regardless
of event volume, so the per-repo window partitions are small.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbwatch.functions.activity import activity_score, momentum, type_counts
from ebbwatch.functions.times import WEEK, periods_between, add_seconds, week_start
from ebbwatch.operators.events import (
    filter_countable,
    filter_dated,
    flatten_events,
    from_raw,
    filter_tracked,
)
from ebbwatch.operators.joins import prepare_join_side
from ebbwatch.operators.watchlist import Watchlist
from ebbwatch.schemas import (
    ACTIVITY_WEIGHTS,
    BASELINE_COLUMN,
    BASELINE_WEEKS,
    COUNTS,
    FEATURES,
    WEEK_KEY,
)
from ebbwatch.sources.scratch import materialize, materialize_with_metric


def repo_history_window() -> WindowSpec:
    """Return a window over each repo's weekly rows, oldest first."""
    return Window.partitionBy("repo_name").orderBy("week_start")


def weekly_counts(events: DataFrame, weight: Column | None = None) -> DataFrame:
    """Aggregate flattened, tracked events into the seven counts per repo and active week."""
    grouped = filter_dated(events).groupBy(
        "repo_name", week_start("event_ts").alias("week_start")
    )
    return grouped.agg(*type_counts(weight))


def archive_counts(archive_events: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Compute ``weekly_counts`` for watched repos directly from the unfiltered archive."""
    return watchlist.keep(weekly_counts(flatten_events(filter_tracked(archive_events))))


def counts_with_live(
    archived: DataFrame, raw_events: DataFrame, watchlist: Watchlist
) -> DataFrame:
    """Compute ``weekly_counts`` for watched repos from flat archive and unarchived live events.

    The archive is read once and may be unfiltered. It is aggregated before the watchlist join,
    with events that also appear in the live data grouped separately by id.
    """
    live = filter_countable(from_raw(raw_events), watchlist).withColumnRenamed(
        "id", "live_id"
    )
    joined = filter_dated(filter_tracked(archived)).join(
        prepare_join_side(live.select("live_id")),
        F.col("id") == F.col("live_id"),
        "left",
    )
    grouped = joined.groupBy(
        "repo_name", week_start("event_ts").alias("week_start"), "live_id"
    )
    archived_counts = materialize(watchlist.keep(grouped.agg(*type_counts())))
    live_only_counts = weekly_counts(live.join(archived_counts, "live_id", "left_anti"))
    combined = archived_counts.drop("live_id").unionByName(live_only_counts)
    return combined.groupBy(*WEEK_KEY).agg(
        *[F.sum(name).alias(name) for name in COUNTS]
    )


def deduplicated_counts(events: DataFrame) -> DataFrame:
    """Compute ``weekly_counts`` after deduplicating by id, keeping the earliest ``dump_hour``.

    Events with a null id are all counted. They go through the same aggregation, grouped by repo,
    type and week, so the archive is read only once.
    """
    has_no_id = F.col("id").isNull()
    fallback_key = F.when(
        has_no_id, F.struct("repo_name", "type", week_start("event_ts"))
    )
    deduplicated = events.groupBy("id", fallback_key.alias("destination")).agg(
        F.min(F.struct("dump_hour", "event_ts", "type", "repo_name")).alias("first"),
        F.count("*").alias("copies"),
    )
    weight = F.when(has_no_id, F.col("copies")).otherwise(1)
    return weekly_counts(deduplicated.select("first.*", "id", "copies"), weight)


def with_features(
    counts: DataFrame,
    lookback: int = BASELINE_WEEKS,
    weights: Mapping[str, int] = ACTIVITY_WEIGHTS,
) -> DataFrame:
    """Add trailing averages, activity score and momentum to weekly counts.

    The averages span the repo's ``lookback`` preceding rows. Inactive weeks have no row and are
    skipped, unless ``fill_calendar`` is applied first.
    """
    window = repo_history_window().rowsBetween(-lookback, -1)
    averages = {
        name: F.avg(count).over(window) for count, name in BASELINE_COLUMN.items()
    }
    return with_scores(counts.withColumns(averages), weights)


def with_scores(
    weekly: DataFrame, weights: Mapping[str, int] = ACTIVITY_WEIGHTS
) -> DataFrame:
    """Compute activity score and momentum from each row's counts and push average."""
    return weekly.withColumns(
        {
            "activity_score": activity_score(weights),
            "momentum_delta": momentum(
                F.col("push_count"), F.col("push_count_4wk_avg")
            ),
        }
    )


def fill_calendar(counts: DataFrame, last_week: Column | None = None) -> DataFrame:
    """Fill gaps in weekly counts with rows of zeros, starting from each repo's first week.

    The calendar ends at ``last_week``, which defaults to the latest week of any repo. In that case
    the counts are materialized first to avoid aggregating the events twice.
    """
    if last_week is None:
        counts, latest = materialize_with_metric(
            counts, F.max(F.unix_seconds("week_start"))
        )
        last_week = F.timestamp_seconds(F.lit(latest))
    else:
        counts = counts.filter(F.col("week_start") <= last_week)
    next_week = F.coalesce(
        F.lead("week_start").over(repo_history_window()), "calendar_end"
    )
    spans = counts.withColumn("calendar_end", add_seconds(last_week, WEEK)).withColumn(
        "weeks", periods_between("week_start", next_week, WEEK)
    )
    week_offset = F.col("step")
    return spans.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("weeks") - 1))
    ).select(
        "repo_name",
        add_seconds("week_start", week_offset * WEEK).alias("week_start"),
        *[
            F.when(week_offset == 0, F.col(name)).otherwise(0).alias(name)
            for name in COUNTS
        ],
    )


def calendar_features(counts: DataFrame, last_week: Column | None = None) -> DataFrame:
    """Compute weekly features on a gap-filled calendar, so that inactivity lowers momentum."""
    return with_features(fill_calendar(counts, last_week))


def compute_weekly_upserts(existing: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return the weekly rows to upsert for new events, with ``outcome`` 'inserted' or 'updated'.

    A late event also changes the trailing averages of later weeks, so ``existing`` must contain
    all rows for the repos with new events. Rows for other repos are not needed.
    """
    averages = F.struct(*BASELINE_COLUMN.values())
    merged = (
        existing.withColumn("is_stored", F.lit(True))
        .unionByName(
            new_counts.withColumn("is_stored", F.lit(False)), allowMissingColumns=True
        )
        .groupBy(*WEEK_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in COUNTS],
            *[F.max(name).alias(name) for name in BASELINE_COLUMN.values()],
            F.bool_or("is_stored").alias("was_stored"),
            F.bool_and("is_stored").alias("same_counts"),
        )
        .withColumn("old_averages", averages)
    )
    outcome = F.when(F.col("was_stored"), "updated").otherwise("inserted")
    return (
        with_features(merged)
        .filter(~(F.col("same_counts") & averages.eqNullSafe(F.col("old_averages"))))
        .select(*WEEK_KEY, *FEATURES, outcome.alias("outcome"))
    )

"""Dashboard rankings. Every sort order ends in a unique key, so limits are deterministic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.operators.joins import skew_join
from ebbwatch.operators.ordering import top_rows
from ebbwatch.sources.scratch import materialize

# Row limits for the weekly table, the bar chart and the event feed.
WEEK_ROWS = 200
TOP_REPOS = 10
FEED_ROWS = 50


def latest_weeks(weekly: DataFrame, limit: int = WEEK_ROWS) -> DataFrame:
    """Return the latest weekly rows, ordered by descending activity score within each week."""
    order_by = [
        F.desc_nulls_first("week_start"),
        F.desc_nulls_first("activity_score"),
        "repo_name",
    ]
    return top_rows(
        weekly.select("repo_name", "week_start", "activity_score"), order_by, limit
    )


def top_repos(weekly: DataFrame, limit: int = TOP_REPOS) -> DataFrame:
    """Return the repos with the highest total activity score over the given weekly rows."""
    totals = _totals_by_repo(weekly).drop("weeks")
    return top_rows(totals, [F.desc("activity_score"), "repo_name"], limit)


def latest_events(raw_events: DataFrame, limit: int = FEED_ROWS) -> DataFrame:
    """Return the latest live events. Null timestamps sort first so they are easy to spot."""
    feed = raw_events.select("id", "event_type", "repo_name", "created_at")
    return top_rows(feed, [F.desc_nulls_first("created_at"), F.desc("id")], limit)


def activity_ranking(weekly: DataFrame) -> DataFrame:
    """Return each repo's total activity score, number of weeks and rank. Ties share a rank.

    Only the distinct totals are sorted, not the repos. Totals that sum to N have at most
    about sqrt(2N) distinct values, which is under two million for a trillion events.
    """
    totals = materialize(_totals_by_repo(weekly))
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("activity_score")))
    ranks = (
        totals.groupBy("activity_score")
        .count()
        .select(
            "activity_score",
            (cumulative_count - F.col("count") + 1).alias("activity_rank"),
        )
    )
    ranked = skew_join(totals, ranks, ["activity_score"], "left")
    return ranked.select(*totals.columns, "activity_rank")


def _totals_by_repo(weekly: DataFrame) -> DataFrame:
    return (
        weekly.filter(F.col("repo_name").isNotNull())
        .groupBy("repo_name")
        .agg(
            F.sum("activity_score").alias("activity_score"), F.count("*").alias("weeks")
        )
    )

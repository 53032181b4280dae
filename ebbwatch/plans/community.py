"""Queries for repo community health, renames and forks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import community, identity, summaries, weekly
from ebbwatch.plans.inputs import AS_OF, Inputs
from ebbwatch.sources.parquet import ParquetTable


def maintainer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top contributor's share of pushes and last push time for each watched repo."""
    inputs = Inputs(spark, data_dir)
    return inputs.watchlist.keep(
        community.maintainer_concentration(inputs.tracked_events())
    )


def unanswered_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unanswered issue count and median response time for each watched repo."""
    return community.issue_responsiveness(Inputs(spark, data_dir).bronze())


def pull_request_backlog(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return watched repos' open pull requests and their ages, from archive and live events."""
    inputs = Inputs(spark, data_dir)
    return community.open_pull_requests(
        inputs.tracked_events(), inputs.read("stored_events"), inputs.watchlist, as_of
    )


def approx_distinct_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a distinct-actor sketch per repo-week, and estimate community sizes from them."""
    inputs = Inputs(spark, data_dir)
    sketches = ParquetTable(
        spark, inputs.scratch / "sketches", summaries.ACTOR_SKETCHES_SCHEMA
    )
    sketches.replace(
        inputs.watchlist.keep(summaries.actor_sketches(inputs.tracked_events()))
    )
    return summaries.estimate_community_sizes(sketches.read())


def renamed_repo_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repo names that are linked by renames and re-creations."""
    inputs = Inputs(spark, data_dir)
    return identity.group_repo_aliases(inputs.read("archive_events"), inputs.watchlist)


def weekly_features_across_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly features by project instead of name to preserve history across renames."""
    inputs = Inputs(spark, data_dir)
    counts = identity.project_counts(inputs.read("archive_events"), inputs.watchlist)
    return weekly.with_features(counts)


def fork_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fork with its root repo and its own push count."""
    return identity.fork_lineage(Inputs(spark, data_dir).read("archive_events"))


def fork_successors(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the most likely successor fork for each watched repo with no push in four weeks."""
    inputs = Inputs(spark, data_dir)
    return identity.find_successor_forks(
        inputs.read("archive_events"),
        inputs.read("stored_events"),
        inputs.watchlist,
        as_of,
    )

"""Dashboard queries."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs.dashboard import refresh_dashboard
from ebbwatch.jobs.rebuild import write_features
from ebbwatch.operators import audits, rankings, summaries
from ebbwatch.plans.inputs import Inputs
from ebbwatch.sources.tables import raw_table, weekly_table
from ebbwatch.streaming.indicators import feed_table, start_live_feed


def latest_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 latest weekly rows, ranked by descending activity within each week."""
    return rankings.latest_weeks(Inputs(spark, data_dir).weekly())


def top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active repos in the 200 latest weekly rows."""
    return rankings.top_repos(latest_weeks(spark, data_dir))


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest events in the raw table."""
    return rankings.latest_events(Inputs(spark, data_dir).read("stored_events"))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly table, then refresh all three panels from the weekly and raw tables."""
    inputs = Inputs(spark, data_dir)
    weekly = weekly_table(spark, inputs.scratch / "weekly")
    write_features(inputs.counts(), weekly)
    return refresh_dashboard(weekly, raw_table(spark, inputs.path("stored_events")))


def stream_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the latest-events feed from the topic stream, and return its final state."""
    inputs = Inputs(spark, data_dir)
    table = feed_table(spark, inputs.scratch / "feed")
    checkpoint = inputs.scratch / "checkpoint"
    raw = raw_table(spark, inputs.path("stored_events"))
    start_live_feed(
        inputs.replay_topic(), raw, table, checkpoint, inputs.pace()
    ).awaitTermination()
    return table.read()


def activity_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank watched repos by total activity over their full history."""
    return rankings.activity_ranking(Inputs(spark, data_dir).weekly())


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weekly activity percentiles across active repos."""
    return summaries.activity_quantiles(Inputs(spark, data_dir).weekly())


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live events, weekly rows, watched repos and watched repos with history."""
    inputs = Inputs(spark, data_dir)
    return audits.coverage(
        inputs.watchlist, inputs.counts(), inputs.read("stored_events")
    )

"""Queries for model-independent decline signals over historical and live events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.times import as_utc
from ebbwatch.operators import decline, events, live
from ebbwatch.plans.inputs import AS_OF, Inputs
from ebbwatch.streaming import indicators, silence


def silent_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of weeks without pushes, pull requests or issues, and whether it ended."""
    return decline.silent_streaks(Inputs(spark, data_dir).calendar())


def baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each week's activity deviation from the repo's trailing four-week baseline."""
    return decline.baseline_deviation(Inputs(spark, data_dir).calendar())


def activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and long-term trend of each repo's weekly activity."""
    return decline.activity_trend(Inputs(spark, data_dir).calendar())


def warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the negative-momentum warning lead time, in weeks, for repos that became inactive."""
    return decline.warning_lead_time(Inputs(spark, data_dir).calendar())


def recent_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each repo's live event counts and activity score over the last 24 and 72 hours."""
    return live.recent_activity(Inputs(spark, data_dir).live_events(), as_of)


def live_momentum(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each watched repo's push rate over the last 72 hours with its archive baseline."""
    inputs = Inputs(spark, data_dir)
    baselines_df = _baselines(inputs, live.baseline_start(as_of))
    return live.live_momentum(baselines_df, inputs.live_events(), F.lit(as_utc(as_of)))


def repo_last_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each watched repo's latest event, push and release times across both sources."""
    inputs = Inputs(spark, data_dir)
    return live.last_activity(_all_events(inputs), inputs.watchlist, as_of)


def release_cadence(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each watched repo's release cadence and whether its next release is overdue."""
    inputs = Inputs(spark, data_dir)
    return live.release_cadence(_all_events(inputs), inputs.watchlist, as_of)


def stream_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return each repo's indicators over 72-hour windows that slide daily."""
    inputs = Inputs(spark, data_dir)
    table = indicators.windows_table(spark, inputs.scratch / "windows")
    indicators.start_activity_windows(
        inputs.replay_topic(), table, inputs.scratch / "checkpoint", inputs.pace()
    ).awaitTermination()
    return table.read()


def stream_momentum(
    spark: SparkSession,
    data_dir: str,
    baseline_start: datetime = live.baseline_start(AS_OF),
) -> DataFrame:
    """Stream the topic to update each watched repo's momentum, and return the final state."""
    inputs = Inputs(spark, data_dir)
    baselines_df = _baselines(inputs, baseline_start)
    table = indicators.momentum_table(spark, inputs.scratch / "momentum")
    indicators.start_momentum(
        inputs.replay_topic(),
        baselines_df,
        table,
        inputs.scratch / "checkpoint",
        inputs.pace(),
    ).awaitTermination()
    return table.read()


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return alerts for inactivity gaps longer than 72 hours."""
    inputs = Inputs(spark, data_dir)
    table = silence.inactivity_table(spark, inputs.scratch / "silences")
    silence.start_inactivity_alerts(
        inputs.replay_topic(), table, inputs.scratch / "checkpoint", inputs.pace()
    ).awaitTermination()
    return silence.read_inactivity_alerts(table)


def _all_events(inputs: Inputs) -> DataFrame:
    """Union archived and live events without filtering or deduplicating across sources."""
    live_df = inputs.live_events()
    return (
        events.flatten_events(inputs.read("archive_events"))
        .select(live_df.columns)
        .union(live_df)
    )


def _baselines(inputs: Inputs, start: datetime) -> DataFrame:
    archive_df = events.flatten_events(inputs.read("archive_events"))
    return live.push_baselines(archive_df, inputs.watchlist, start)

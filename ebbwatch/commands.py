"""CLI entry points for the jobs. Each takes a SparkSession plus paths, addresses and numbers.

``cli`` exposes every public function here as a subcommand, with an option for each parameter.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbwatch import schemas
from ebbwatch.jobs import (
    alerts,
    backfill,
    dashboard,
    merge_dumps,
    modelling,
    rebuild,
    retention,
)
from ebbwatch.jobs.capture import write_capture
from ebbwatch.jobs.refresh import StatePaths, refresh_week
from ebbwatch.operators import live
from ebbwatch.operators.watchlist import Watchlist
from ebbwatch.operators.weekly import calendar_features, weekly_counts
from ebbwatch.risk import drift, forecast, scores, validation
from ebbwatch.risk.labels import with_labels
from ebbwatch.risk.model import RiskModel, retrain
from ebbwatch.sources.files import read_dump_lines, read_pages, read_watchlist_lines
from ebbwatch.sources.revisions import RevisionLog
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.tables import (
    bronze_table,
    quarantine_table,
    raw_table,
    weekly_parquet_table,
    weekly_table,
)
from ebbwatch.sources.topics import open_topic
from ebbwatch.streaming import dedup, indicators, scoring, silence
from ebbwatch.streaming.dumps import start_dump_loader
from ebbwatch.streaming.ingest import start_ingest
from ebbwatch.streaming.relay import start_relay
from ebbwatch.streaming.runner import Pace
from ebbwatch.streaming.weekly import start_weekly_upsert

READERS = {
    "weekly": lambda spark, target: weekly_table(spark, target).read(),
    "raw": lambda spark, target: raw_table(spark, target).read(),
    "windows": lambda spark, path: indicators.windows_table(spark, path).read(),
    "momentum": lambda spark, path: indicators.momentum_table(spark, path).read(),
    "feed": lambda spark, path: indicators.feed_table(spark, path).read(),
    "silences": lambda spark, path: silence.read_inactivity_alerts(
        silence.inactivity_table(spark, path)
    ),
    "scores": lambda spark, path: modelling.ScoresTable(spark, path).read(),
    "risks": lambda spark, path: scoring.live_scores_table(spark, path).read(),
}


def archive_rebuild(
    spark: SparkSession, dumps: list[str], watchlist: str, bronze: str, weekly: str
) -> rebuild.RebuildReport:
    """Rebuild the bronze and weekly feature tables from the dumps, overwriting both."""
    return rebuild.rebuild(spark, dumps, watchlist, bronze, weekly)


def archive_merge(
    spark: SparkSession,
    dumps: list[str],
    watchlist: str,
    bronze: str,
    weekly: str,
    serve: str | None = None,
) -> DataFrame:
    """Merge new or late dumps into bronze and the weekly features, and count the changed rows."""
    bronze_layer = bronze_table(spark, bronze)
    changes = merge_dumps.merge_dumps(
        read_dump_lines(spark, dumps),
        _load_watchlist(spark, watchlist),
        bronze_layer.read(),
        weekly_parquet_table(spark, weekly, serve and weekly_table(spark, serve)),
        add_to=bronze_layer,
    )
    return changes.groupBy("outcome").count()


def archive_load(
    spark: SparkSession,
    landing: str,
    watchlist: str,
    bronze: str,
    checkpoint: str,
    pace: Pace,
) -> StreamingQuery:
    """Append dumps to bronze as they arrive in the landing directory."""
    return start_dump_loader(
        spark, landing, _load_watchlist(spark, watchlist), bronze, checkpoint, pace
    )


def archive_trim(
    spark: SparkSession,
    bronze: str,
    as_of: datetime,
    days: int = retention.RETENTION_DAYS,
) -> DataFrame:
    """Rewrite bronze, dropping events older than the retention period."""
    return retention.apply_bronze_retention(spark, bronze, as_of.date(), days)


def archive_backfill(
    spark: SparkSession, dumps: list[str], watchlist: str, raw: str
) -> None:
    """Backfill the raw table with missing events from the dumps."""
    lines = read_dump_lines(spark, dumps)
    backfill.backfill_raw_table(
        lines, _load_watchlist(spark, watchlist), raw_table(spark, raw)
    )


def archive_replay(
    spark: SparkSession, archive: str, watchlist: str, topic: str
) -> None:
    """Replay events from a loaded archive to the topic."""
    archive_events = spark.read.schema(schemas.ARCHIVE_EVENTS_SCHEMA).parquet(archive)
    backfill.replay_archive(
        archive_events, _load_watchlist(spark, watchlist), open_topic(spark, topic)
    )


def features_build(spark: SparkSession, bronze: str, weekly: str) -> None:
    """Recompute the weekly features from the bronze layer and overwrite the table."""
    counts = weekly_counts(bronze_table(spark, bronze).read())
    rebuild.write_features(counts, weekly_table(spark, weekly))


def features_publish(spark: SparkSession, weekly: str, to: str) -> int:
    """Overwrite a target table, usually in the serving database, with the weekly features."""
    return weekly_table(spark, to).replace(weekly_table(spark, weekly).read())


def relay(
    spark: SparkSession,
    landing: str,
    watchlist: str,
    topic: str,
    checkpoint: str,
    pace: Pace,
    page_format: str = "parquet",
) -> StreamingQuery:
    """Publish deduplicated tracked events from the API pages in the landing directory."""
    watched_repos = _load_watchlist(spark, watchlist)
    target = open_topic(spark, topic)
    return start_relay(
        spark, landing, watched_repos, target, checkpoint, pace, page_format=page_format
    )


def filter_repeats(
    spark: SparkSession,
    topic: str,
    to: str,
    checkpoint: str,
    pace: Pace,
    hours: int = 2,
) -> StreamingQuery:
    """Copy one topic to another, deduplicating messages by id within a time window."""
    source = open_topic(spark, topic)
    target = open_topic(spark, to)
    return dedup.start_deduplication(
        source, target, checkpoint, pace, timedelta(hours=hours)
    )


def ingest(
    spark: SparkSession,
    topic: str,
    raw: str,
    quarantine: str,
    checkpoint: str,
    pace: Pace,
) -> StreamingQuery:
    """Ingest events from the topic into the raw table, skipping duplicates."""
    tables = raw_table(spark, raw), quarantine_table(spark, quarantine)
    return start_ingest(open_topic(spark, topic), *tables, checkpoint, pace)


def raw_compact(spark: SparkSession, raw: str, to: str) -> None:
    """Write a compacted copy of the raw table, with few files per id range, to speed up ingestion."""
    target = raw_table(spark, to)
    target.create_if_missing()
    target.insert_absent(raw_table(spark, raw).read())


def live_weekly(
    spark: SparkSession,
    topic: str,
    watchlist: str,
    bronze: str,
    weekly: str,
    checkpoint: str,
    pace: Pace,
    serve: str | None = None,
) -> StreamingQuery:
    """Upsert the weekly features as events arrive on the topic."""
    return start_weekly_upsert(
        open_topic(spark, topic),
        _load_watchlist(spark, watchlist),
        bronze_table(spark, bronze).read(),
        weekly_parquet_table(spark, weekly, serve and weekly_table(spark, serve)),
        checkpoint,
        pace,
    )


def live_windows(
    spark: SparkSession, topic: str, table: str, checkpoint: str, pace: Pace
) -> StreamingQuery:
    """Stream updates to each repo's 72-hour activity indicators."""
    sink = indicators.windows_table(spark, table)
    return indicators.start_activity_windows(
        open_topic(spark, topic), sink, checkpoint, pace
    )


def live_momentum(
    spark: SparkSession,
    topic: str,
    watchlist: str,
    bronze: str,
    as_of: datetime,
    table: str,
    checkpoint: str,
    pace: Pace,
) -> StreamingQuery:
    """Stream updates to each watched repo's push rate relative to its archive baseline."""
    archive_events = bronze_table(spark, bronze).read()
    watched_repos = _load_watchlist(spark, watchlist)
    baselines = live.push_baselines(
        archive_events, watched_repos, live.baseline_start(as_of)
    )
    source = open_topic(spark, topic)
    sink = indicators.momentum_table(spark, table)
    return indicators.start_momentum(source, baselines, sink, checkpoint, pace)


def live_feed(
    spark: SparkSession, topic: str, raw: str, table: str, checkpoint: str, pace: Pace
) -> StreamingQuery:
    """Stream updates to the feed of latest events."""
    events_table = raw_table(spark, raw)
    sink = indicators.feed_table(spark, table)
    return indicators.start_live_feed(
        open_topic(spark, topic), events_table, sink, checkpoint, pace
    )


def live_silences(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoint: str,
    pace: Pace,
    hours: int = silence.INACTIVITY_HOURS,
) -> StreamingQuery:
    """Open and close repo inactivity alerts."""
    sink = silence.inactivity_table(spark, table)
    return silence.start_inactivity_alerts(
        open_topic(spark, topic), sink, checkpoint, pace, hours
    )


def live_risks(
    spark: SparkSession,
    topic: str,
    watchlist: str,
    bronze: str,
    raw: str,
    model: str,
    as_of: datetime,
    table: str,
    checkpoint: str,
    pace: Pace,
) -> StreamingQuery:
    """Stream updates to each repo's risk score for the current week."""
    watched_repos = _load_watchlist(spark, watchlist)
    archive_events = bronze_table(spark, bronze).read()
    raw_events = raw_table(spark, raw).read()
    sink = scoring.live_scores_table(spark, table)
    return scoring.start_risk_scoring(
        open_topic(spark, topic),
        watched_repos,
        archive_events,
        raw_events,
        model,
        as_of,
        sink,
        checkpoint,
        pace,
    )


def model_train(spark: SparkSession, weekly: str, model: str) -> DataFrame:
    """Train and save the risk model, reusing any previous tuning, and rank its features."""
    return scores.feature_ranking(
        spark, retrain(_load_labelled_weeks(spark, weekly), model)
    )


def model_tune(spark: SparkSession, weekly: str, model: str) -> DataFrame:
    """Tune hyperparameters by cross-validation and save the best model."""
    return modelling.tune_hyperparameters(_load_labelled_weeks(spark, weekly), model)


def model_threshold(
    spark: SparkSession,
    weekly: str,
    model: str,
    min_precision: float = modelling.MIN_PRECISION,
) -> DataFrame:
    """Choose the alert threshold on held-out weeks, and save a model with it."""
    return modelling.choose_threshold(
        _load_labelled_weeks(spark, weekly), model, min_precision
    )


def model_validate(spark: SparkSession, weekly: str) -> DataFrame:
    """Cross-validate the model with folds grouped by repo."""
    return modelling.cross_validate_by_repo(_load_labelled_weeks(spark, weekly))


def model_backtest(
    spark: SparkSession, weekly: str, weeks: int = validation.TEST_WEEKS
) -> DataFrame:
    """Backtest weekly retraining and alerting on the latest labelled weeks."""
    return validation.backtest(_load_labelled_weeks(spark, weekly), weeks)


def model_score(spark: SparkSession, weekly: str, model: str, table: str) -> None:
    """Write the risk score and rank for every repo and week using a saved model."""
    modelling.write_scores(_load_calendar_features(spark, weekly), model, table)


def model_explain(spark: SparkSession, weekly: str, model: str) -> DataFrame:
    """Explain the latest week's alerts using a saved model."""
    return scores.alert_reasons(
        RiskModel.load(spark, model), _load_calendar_features(spark, weekly)
    )


def model_drift(spark: SparkSession, weekly: str) -> DataFrame:
    """Measure feature drift between the training data and the latest weeks."""
    return drift.feature_drift(_load_calendar_features(spark, weekly))


def model_forecast(
    spark: SparkSession, weekly: str, weeks: int = forecast.HORIZON
) -> DataFrame:
    """Forecast each repo's weekly activity beyond the latest week in the table."""
    return forecast.forecast_activity(_load_calendar_features(spark, weekly), weeks)


def alert(
    spark: SparkSession,
    bronze: str,
    raw: str,
    watchlist: str,
    as_of: datetime,
    model: str,
    table: str,
    threshold: float | None = None,
) -> DataFrame:
    """Retrain on all events, write the last complete week's risk scores and list flagged repos."""
    archive_events = bronze_table(spark, bronze).read()
    raw_events = raw_table(spark, raw).read()
    watched_repos = _load_watchlist(spark, watchlist)
    scored = alerts.generate_alerts(
        archive_events, raw_events, watched_repos, as_of, model, table, threshold
    )
    return scored.filter("flagged").orderBy("risk", ascending=False)


def refresh(
    spark: SparkSession,
    as_of: datetime,
    dumps: list[str],
    watchlist: str,
    bronze: str,
    weekly: str,
    model: str,
    history: str,
    table: str,
    days: int = retention.RETENTION_DAYS,
) -> DataFrame:
    """Merge new dumps, apply retention, score the last week with the saved model and list alerts."""
    paths = StatePaths(bronze, weekly, model, scores=history, alerts=table)
    report = refresh_week(
        spark, as_of, dumps, _load_watchlist(spark, watchlist), paths, days
    )
    return report.filter("alert != 'none'").orderBy("risk", ascending=False)


def panels(spark: SparkSession, weekly: str, raw: str) -> DataFrame:
    """Compute the data for the three dashboard panels."""
    return dashboard.refresh_dashboard(
        weekly_table(spark, weekly), raw_table(spark, raw)
    )


def capture(
    spark: SparkSession,
    dumps: list[str],
    new_dumps: list[str],
    watchlist: str,
    landing: str,
    topic: str,
    raw: str,
    data_dir: str,
    page_format: str = "parquet",
) -> None:
    """Snapshot the system's inputs to a capture directory for the built-in queries."""
    write_capture(
        data_dir,
        loaded_dumps=read_dump_lines(spark, dumps),
        new_dumps=read_dump_lines(spark, new_dumps),
        watchlist_lines=read_watchlist_lines(spark, watchlist),
        pages=read_pages(spark, landing, page_format),
        messages=open_topic(spark, topic).read(),
        raw_events=raw_table(spark, raw).read(),
    )


def read(spark: SparkSession, kind: str, table: str) -> DataFrame:
    """Read the current rows of a stored table."""
    return READERS[kind](spark, table)


def superseded(spark: SparkSession, table: str) -> str:
    """List superseded data from earlier runs that can be deleted from an upserted or live table."""
    return "\n".join(RevisionLog(spark, f"{table}/_revisions").superseded())


def _load_watchlist(spark: SparkSession, path: str) -> Watchlist:
    """Load a snapshot of the watchlist so that edits to the file do not affect a running job."""
    return Watchlist(materialize(read_watchlist_lines(spark, path)))


def _load_calendar_features(spark: SparkSession, weekly: str) -> DataFrame:
    return calendar_features(weekly_table(spark, weekly).read())


def _load_labelled_weeks(spark: SparkSession, weekly: str) -> DataFrame:
    return with_labels(_load_calendar_features(spark, weekly))

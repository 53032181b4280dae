"""Inactivity alerts for repos on the live stream.

Events are bucketed into periods as long as the inactivity threshold. A gap within one period cannot
exceed the threshold, so only a repo's first and last event per period (a span) need to be stored.
An active repo therefore has a few rows per week, and a late event only extends a span or adds one.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.functions.times import HOUR, period_start, add_seconds
from ebbwatch.operators.events import filter_dated, from_raw, filter_tracked
from ebbwatch.sources.parquet import KeyedTable
from ebbwatch.sources.revisions import Revision
from ebbwatch.sources.topics import Topic
from ebbwatch.streaming.runner import AVAILABLE_NOW, Pace
from ebbwatch.streaming.views import Step, advance_clock, start_view

INACTIVITY_HOURS = 72
_KEY = ("repo_name", "period")


def inactivity_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of per-repo activity spans. ``alert`` marks those followed by inactivity."""
    schema = (
        "repo_name string, period timestamp, first_at timestamp, last_at timestamp, "
        "next_at timestamp, alert boolean"
    )
    return KeyedTable(spark, path, schema, _KEY)


def read_inactivity_alerts(table: KeyedTable) -> DataFrame:
    """Return the stored alerts. ``silent_until`` is null for open alerts."""
    return (
        table.read()
        .filter("alert")
        .select(
            "repo_name",
            F.col("last_at").alias("silent_from"),
            F.col("next_at").alias("silent_until"),
        )
    )


def start_inactivity_alerts(
    topic: Topic,
    table: KeyedTable,
    checkpoint: str,
    trigger: Pace = AVAILABLE_NOW,
    hours: int = INACTIVITY_HOURS,
) -> StreamingQuery:
    """Maintain an alert for each gap longer than ``hours`` in a repo's tracked events.

    A repo's trailing gap is measured to the latest arrival on the topic, so its alert opens even if
    the repo has no new messages. Subsequent events can close, shorten, split or retract an alert.
    """
    threshold_seconds = hours * HOUR

    def update(step: Step) -> None:
        events = filter_dated(filter_tracked(from_raw(step.new_events))).filter(
            F.col("repo_name").isNotNull()
        )
        as_of = advance_clock(step.revision, step.messages)
        is_alert = _is_followed_by_gap(as_of, threshold_seconds)
        overdue_repos = _newly_overdue(
            step.revision, events, add_seconds(as_of, -threshold_seconds)
        )
        affected_repos = events.select("repo_name").union(overdue_repos)
        spans = _changed_spans(
            table.lookup(step.revision, affected_repos),
            events,
            is_alert,
            threshold_seconds,
        )
        table.upsert(step.revision, spans)

    return start_view(topic, table, update, checkpoint, trigger)


def _newly_overdue(revision: Revision, events: DataFrame, cutoff: Column) -> DataFrame:
    """Return the repos whose last recorded event has just become older than ``cutoff``.

    The revision retains only repos active since the cutoff, so closed spans are never scanned.
    """
    new_events = events.select("repo_name", "event_ts")
    active_repos = revision.read(revision.folders("waiting"), new_events.schema.toDDL())
    latest_per_repo = (
        active_repos.union(new_events)
        .groupBy("repo_name")
        .agg(F.max("event_ts").alias("event_ts"))
    )
    revision.keep("waiting", latest_per_repo.filter(F.col("event_ts") >= cutoff))
    return active_repos.filter(F.col("event_ts") < cutoff).select("repo_name")


def _is_followed_by_gap(as_of: Column, threshold_seconds: int) -> Column:
    return F.coalesce("next_at", as_of) > add_seconds("last_at", threshold_seconds)


def _changed_spans(
    existing_spans: DataFrame, events: DataFrame, is_alert: Column, period_seconds: int
) -> DataFrame:
    """Return the spans added or changed by ``events``, and those whose alert opened as time advanced."""
    event_spans = events.select(
        "repo_name",
        period_start("event_ts", period_seconds).alias("period"),
        F.col("event_ts").alias("first_at"),
        F.col("event_ts").alias("last_at"),
    )
    state = F.struct("first_at", "last_at", "next_at", "alert")
    next_span_start = F.lead("first_at").over(
        Window.partitionBy("repo_name").orderBy("period")
    )
    return (
        existing_spans.select(*event_spans.columns, state.alias("before"))
        .unionByName(event_spans, allowMissingColumns=True)
        .groupBy(*_KEY)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.max("before").alias("before"),
        )
        .withColumn("next_at", next_span_start)
        .withColumn("alert", is_alert)
        .filter(~state.eqNullSafe(F.col("before")))
        .drop("before")
    )

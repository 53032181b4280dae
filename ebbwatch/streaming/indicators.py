"""Live tables for the dashboard: sliding activity windows, momentum and the event feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.functions.times import HOUR, add_seconds
from ebbwatch.operators.events import from_raw, filter_tracked
from ebbwatch.operators.live import (
    LIVE_HOURS,
    WINDOW_COUNTS,
    live_momentum,
    window_counts,
)
from ebbwatch.operators.rankings import FEED_ROWS, latest_events
from ebbwatch.schemas import PUSH
from ebbwatch.sources.id_blocks import collect_blocks
from ebbwatch.sources.parquet import KeyedTable
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.tables import RawTable
from ebbwatch.sources.topics import Topic
from ebbwatch.streaming.runner import AVAILABLE_NOW, Pace
from ebbwatch.streaming.views import Step, advance_clock, start_view


def windows_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the activity table, with one row per repo and non-empty sliding window."""
    schema = (
        "repo_name string, window_start timestamp, window_end timestamp, event_count bigint, "
        "push_count bigint, star_count bigint, activity_score bigint"
    )
    return KeyedTable(spark, path, schema, ["repo_name", "window_start"])


def momentum_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the momentum table, with one row per watched repo."""
    schema = "repo_name string, as_of timestamp, live_pushes bigint, baseline double, momentum double"
    return KeyedTable(spark, path, schema, ["repo_name"])


def feed_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the feed table, which holds the latest events numbered from 1."""
    schema = "row_no int, id bigint, event_type string, repo_name string, created_at timestamp"
    return KeyedTable(spark, path, schema, ["id"])


def start_activity_windows(
    topic: Topic,
    table: KeyedTable,
    checkpoint: str,
    trigger: Pace = AVAILABLE_NOW,
    hours: int = LIVE_HOURS,
) -> StreamingQuery:
    """Maintain per-repo counts over sliding windows of ``hours`` that start every midnight."""

    def update(step: Step) -> None:
        new_counts = window_counts(from_raw(step.new_events), hours)
        existing_counts = table.lookup(step.revision, new_counts.select(table.key))
        totals = [F.sum(name).alias(name) for name in WINDOW_COUNTS]
        windows = existing_counts.unionByName(new_counts).groupBy(
            *table.key, "window_end"
        )
        table.upsert(step.revision, windows.agg(*totals))

    return start_view(topic, table, update, checkpoint, trigger)


def start_momentum(
    topic: Topic,
    baselines: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: Pace = AVAILABLE_NOW,
    hours: int = LIVE_HOURS,
) -> StreamingQuery:
    """Maintain each repo's live push rate relative to ``push_baselines``, as of the latest arrival.

    Every row is rewritten after each batch, because the window also advances for inactive repos.
    Pushes are evicted from state once they fall outside the window.
    """
    baselines = materialize(baselines)

    def update(step: Step) -> None:
        as_of = advance_clock(step.revision, step.messages)
        new_pushes = filter_tracked(from_raw(step.new_events), [PUSH]).drop("id")
        existing_pushes = step.revision.read(
            step.revision.folders("pushes"), new_pushes.schema.toDDL()
        )
        live_pushes = existing_pushes.union(new_pushes).filter(
            F.col("event_ts") >= add_seconds(as_of, -hours * HOUR)
        )
        momentum = live_momentum(
            baselines, step.revision.keep("pushes", live_pushes), as_of, hours
        )
        table.rewrite(step.revision, momentum.withColumn("as_of", as_of))

    return start_view(topic, table, update, checkpoint, trigger)


def start_live_feed(
    topic: Topic,
    raw_table: RawTable,
    table: KeyedTable,
    checkpoint: str,
    trigger: Pace = AVAILABLE_NOW,
    limit: int = FEED_ROWS,
) -> StreamingQuery:
    """Maintain a feed of the latest events, bootstrapped from the raw table on the first run.

    If a message's id is already in the raw table, the raw row takes precedence. The result is
    therefore the same whether ingestion runs ahead of the feed or behind it.
    """
    if table.revisions.current().number == 0:
        with table.revisions.next() as revision:
            table.rewrite(
                revision,
                latest_events(raw_table.read_newest("created_at", limit), limit),
            )

    def update(step: Step) -> None:
        new_events = step.new_events
        block_events = raw_table.read_blocks(collect_blocks(new_events)).drop("payload")
        ingested_events = block_events.join(new_events, "id", "left_semi")
        events = new_events.join(ingested_events, "id", "left_anti").unionByName(
            ingested_events
        )
        feed = table.read(step.revision).drop("row_no")
        candidates = feed.unionByName(events.join(feed, "id", "left_anti"))
        table.rewrite(step.revision, latest_events(candidates, limit))

    return start_view(topic, table, update, checkpoint, trigger)

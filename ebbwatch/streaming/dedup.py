"""Streaming message deduplication with bounded state."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.operators.events import with_header
from ebbwatch.operators.ordering import first_per_key
from ebbwatch.schemas import POSITION_COLUMNS
from ebbwatch.sources.scratch import staged
from ebbwatch.sources.topics import Topic
from ebbwatch.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    batch_idempotency_key,
    start_foreach_batch,
)

DEDUP_HORIZON = timedelta(hours=2)


def start_deduplication(
    source: Topic,
    target: Topic,
    checkpoint: str,
    trigger: Pace = AVAILABLE_NOW,
    horizon: timedelta = DEDUP_HORIZON,
) -> StreamingQuery:
    """Publish the first message per id, dropping duplicates within ``horizon`` of an earlier copy.

    Spark's state store retains an id for one to two horizons of arrival time, so a new event is
    published regardless of its age. State is only used to flag duplicates; the messages bypass it.
    ``dropDuplicatesWithinWatermark`` would keep an arbitrary copy rather than the first, drop a
    message that falls behind the watermark, and send all copies of an id through one task.
    """
    stream = source.stream(trigger.batch_limit)
    messages = with_header(stream, "value").select("event.id", *stream.columns)
    messages = messages.filter(F.col("id").isNotNull())
    duplicate_markers = _previously_seen_ids(messages, int(horizon.total_seconds()))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # A duplicate marker has a null position, so it sorts before the messages with its id.
        first_rows = first_per_key(batch, "id", ("arrived_at", *POSITION_COLUMNS))
        # Staging executes the batch and commits its state, even if it was published before a crash.
        with staged(first_rows.filter(F.col("seq").isNotNull())) as deduplicated:
            target.publish(deduplicated, batch_idempotency_key(batch, batch_id))

    messages_with_markers = messages.unionByName(
        duplicate_markers, allowMissingColumns=True
    )
    return start_foreach_batch(
        messages_with_markers, process_batch, checkpoint, trigger
    )


def _previously_seen_ids(messages: DataFrame, horizon_seconds: int) -> DataFrame:
    """Return ids that share a window with an earlier batch, as duplicates within the horizon always do."""
    window = F.window(
        "arrived_at", f"{2 * horizon_seconds} seconds", f"{horizon_seconds} seconds"
    )
    return (
        messages.select("id", "arrived_at", F.current_timestamp().alias("batch_time"))
        .withWatermark("arrived_at", "0 seconds")
        .groupBy("id", window)
        .agg((F.min("batch_time") != F.max("batch_time")).alias("met_before"))
        .filter("met_before")
        .select("id")
    )

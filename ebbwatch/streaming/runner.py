"""Trigger settings and helpers for starting ``foreachBatch`` queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

_MERGE_CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limit for a streaming query.

    With an ``interval`` such as '30 seconds', the query runs until stopped. Without one, it
    processes all available data and terminates. ``batch_limit`` is the maximum number of files or
    Kafka messages per micro-batch; the rest are deferred to later batches.
    """

    interval: str | None = None
    batch_limit: int | None = None


AVAILABLE_NOW = Pace()


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Pace,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its id. A batch may be replayed after a crash.

    The query resumes from ``checkpoint``. Row-level transformations, such as parsing, belong in
    ``stream``, where they are defined once instead of for every batch.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        # This is the stream's own session. Without the setting, a cached batch keeps every
        # shuffle partition and writes one small file for each.
        batch.sparkSession.conf.set(_MERGE_CACHED_PARTITIONS, True)
        handler(batch, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(handle_batch)
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
        .start()
    )


def batch_idempotency_key(batch: DataFrame, batch_id: int) -> str:
    """Return a key that is unique to this query and micro-batch, and stable across replays."""
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query_id}-{batch_id:010d}"

"""Append hourly dumps to the bronze layer as they land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.operators.events import dump_lines_to_bronze
from ebbwatch.operators.watchlist import Watchlist
from ebbwatch.sources.files import stream_dump_lines
from ebbwatch.sources.tables import bronze_table
from ebbwatch.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    batch_idempotency_key,
    start_foreach_batch,
)


def start_dump_loader(
    spark: SparkSession,
    landing_path: str,
    watchlist: Watchlist,
    bronze_path: str,
    checkpoint: str,
    trigger: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Load each plain or gzipped file under ``landing_path`` exactly once, including late files.

    Each micro-batch is a separate table load, so a replayed batch overwrites its own rows.
    """
    bronze = bronze_table(spark, bronze_path)
    bronze.create_if_missing()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        bronze.add(
            dump_lines_to_bronze(batch, watchlist),
            batch_idempotency_key(batch, batch_id),
        )

    lines = stream_dump_lines(spark, landing_path, trigger.batch_limit)
    return start_foreach_batch(lines, process_batch, checkpoint, trigger)

"""Capture a snapshot of a running system as input for the built-in queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators.events import to_archive
from ebbwatch.schemas import POSITION_COLUMNS


def write_capture(
    data_dir: str,
    loaded_dumps: DataFrame,
    new_dumps: DataFrame,
    watchlist_lines: DataFrame,
    pages: DataFrame,
    messages: DataFrame,
    raw_events: DataFrame,
) -> None:
    """Write the six capture tables, which must not already exist. Both dump inputs are raw lines.

    Messages are renumbered in position order so that ``seq`` alone is a unique key.
    """
    renumbered = messages.orderBy(*POSITION_COLUMNS).withColumn(
        "seq", F.monotonically_increasing_id()
    )
    tables = {
        "archive_events": to_archive(loaded_dumps),
        "archive_lines": new_dumps,
        "watchlist_lines": watchlist_lines,
        "api_pages": pages,
        "topic_messages": renumbered.drop("slot"),
        "stored_events": raw_events,
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")

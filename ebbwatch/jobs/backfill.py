"""Backfill or replay archived events to fill gaps in the live pipeline or rebuild its consumers."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators.events import to_messages
from ebbwatch.operators.messages import filter_valid, validate_messages
from ebbwatch.operators.ordering import first_per_key
from ebbwatch.operators.watchlist import Watchlist
from ebbwatch.schemas import TRACKED_TYPES
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.tables import RawTable
from ebbwatch.sources.topics import Topic

log = logging.getLogger(__name__)


def backfill_raw_table(
    lines: DataFrame, watchlist: Watchlist, raw_table: RawTable
) -> int:
    """Insert missing tracked events for watched repos from the dumps into the raw table.

    Lines that fail ingestion validation are skipped. Dumps are unordered, so deduplication by id
    keeps the lexicographically smallest line. Returns the number of rows inserted.
    """
    valid_events = filter_valid(
        validate_messages(lines.select(F.col("line").alias("value")))
    )
    tracked_events = watchlist.keep(
        valid_events.filter(F.col("event_type").isin(*TRACKED_TYPES))
    )
    raw_events = tracked_events.select(
        "id", "event_type", "repo_name", "created_at", F.col("value").alias("payload")
    )
    raw_table.create_if_missing()
    deduplicated = materialize(first_per_key(raw_events, "id", ["payload"]))
    inserted_count = raw_table.insert_absent(deduplicated)
    log.info("backfill: %d events inserted", inserted_count)
    return inserted_count


def replay_archive(
    archive_events: DataFrame, watchlist: Watchlist, topic: Topic
) -> None:
    """Publish tracked archive events for watched repos, including invalid and duplicate records."""
    topic.publish(to_messages(archive_events, watchlist), f"replay-{uuid4().hex}")

"""Shared input layers for queries, derived from a capture."""

from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame

from ebbwatch.operators import events, weekly
from ebbwatch.operators.watchlist import Watchlist
from ebbwatch.sources.capture import Capture
from ebbwatch.streaming.runner import Pace

# Default as-of timestamp for queries.
AS_OF = datetime(2025, 3, 10, tzinfo=UTC)


class Inputs(Capture):
    """A capture and its derived data layers."""

    @cached_property
    def watchlist(self) -> Watchlist:
        return Watchlist(self.read("watchlist_lines"))

    def tracked_events(self) -> DataFrame:
        """Flatten tracked archive events of all repos, to aggregate before the watchlist join."""
        return events.flatten_events(events.filter_tracked(self.read("archive_events")))

    def bronze(self) -> DataFrame:
        return events.to_bronze(self.read("archive_events"), self.watchlist)

    def live_events(self) -> DataFrame:
        return events.from_raw(self.read("stored_events"))

    def counts(self) -> DataFrame:
        return weekly.archive_counts(self.read("archive_events"), self.watchlist)

    def weekly(self) -> DataFrame:
        return weekly.with_features(self.counts())

    def calendar(self) -> DataFrame:
        return weekly.calendar_features(self.counts())

    def pace(self, table: str = "topic_messages") -> Pace:
        """Return trigger settings that process a replayed table in several micro-batches."""
        return Pace(batch_limit=self.files_per_batch(table))

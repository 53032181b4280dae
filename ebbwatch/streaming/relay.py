"""Deduplicate events from overlapping events API pages and publish them to a topic."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.concurrency import side_by_side
from ebbwatch.operators.events import filter_tracked
from ebbwatch.operators.pages import (
    FAILURE_OUTCOMES,
    deduplicate_elements,
    page_elements,
)
from ebbwatch.operators.watchlist import Watchlist
from ebbwatch.schemas import TRACKED_TYPES
from ebbwatch.sources.files import stream_pages
from ebbwatch.sources.journal import Journal
from ebbwatch.sources.revisions import Revision, RevisionLog
from ebbwatch.sources.scratch import cached, staged
from ebbwatch.sources.topics import Topic
from ebbwatch.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    batch_idempotency_key,
    start_foreach_batch,
)

log = logging.getLogger(__name__)

_SEEN_IDS = Journal("seen", "id string")


@dataclass(frozen=True)
class RelayReport:
    """Metrics for one micro-batch. ``failures`` counts responses without a page, by outcome."""

    batch_id: int
    published: int
    failures: dict[str, int]


def log_report(report: RelayReport) -> None:
    log.log(logging.WARNING if report.failures else logging.INFO, report)


def start_relay(
    spark: SparkSession,
    landing_path: str,
    watchlist: Watchlist,
    topic: Topic,
    checkpoint: str,
    trigger: Pace = AVAILABLE_NOW,
    report: Callable[[RelayReport], None] = log_report,
    page_format: str = "parquet",
) -> StreamingQuery:
    """Publish the first occurrence of each id in the pages of watched repos, if its type is tracked.

    Responses are read from Parquet or JSON files under ``landing_path`` using ``schemas.PAGES_SCHEMA``.
    An inactive repo's page returns the same events for years, so ids are retained indefinitely.
    They are marked as seen only after their events are published.
    """
    pages = stream_pages(spark, landing_path, trigger.batch_limit, page_format)
    state_log = RevisionLog(spark, f"{checkpoint}/memory")
    metric_exprs = [
        F.count_if(F.col("id").isNotNull() & F.col("type").isin(*TRACKED_TYPES)).alias(
            "published"
        ),
        *[
            F.sum(F.when(F.col("outcome") == name, F.col("rows"))).alias(name)
            for name in FAILURE_OUTCOMES
        ],
    ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            deduplicate_elements(batch)
        ) as deduplicated, state_log.next() as revision:
            with _filter_unseen(revision, deduplicated, metric_exprs) as (
                unseen,
                metrics,
            ):
                events = unseen.filter(F.col("id").isNotNull())
                side_by_side(
                    batch.sparkSession,
                    lambda: topic.publish(
                        filter_tracked(events), batch_idempotency_key(batch, batch_id)
                    ),
                    lambda: _SEEN_IDS.record(
                        revision, events.select("id"), read_back=False
                    ),
                )
        failures = {
            name: count for name in FAILURE_OUTCOMES if (count := metrics[name])
        }
        report(RelayReport(batch_id, metrics["published"], failures))

    return start_foreach_batch(
        page_elements(watchlist.keep(pages)), process_batch, checkpoint, trigger
    )


@contextmanager
def _filter_unseen(
    revision: Revision, firsts: DataFrame, tallies: list[Column]
) -> Iterator[tuple[DataFrame, dict]]:
    """Yield the unseen rows of the cached ``firsts``, materialized for reuse, and their metrics.

    The lookup result is staged so that the lookup runs only once. A new relay has no seen ids to
    look up, so it reads its whole backlog directly from the cache.
    """
    unseen = _SEEN_IDS.unseen(revision, firsts)
    if unseen.is_cached:
        # This action populates the cache, so the two consumers do not both parse the pages.
        yield unseen, unseen.agg(*tallies).first().asDict()
    else:
        observation = Observation()
        with staged(unseen.observe(observation, *tallies)) as staged_df:
            yield staged_df, observation.get

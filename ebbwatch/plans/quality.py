"""Data quality checks on the inputs that alerts depend on."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import audits, events, summaries
from ebbwatch.plans.inputs import Inputs


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the watchlist, bronze and the weekly table."""
    inputs = Inputs(spark, data_dir)
    return audits.layer_counts(inputs.watchlist, inputs.tracked_events())


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each dump file by outcome: corrupt, filtered out or used."""
    inputs = Inputs(spark, data_dir)
    return audits.dump_line_classes(inputs.read("archive_lines"), inputs.watchlist)


def missing_dump_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of hours missing from the archive."""
    return audits.missing_hours(Inputs(spark, data_dir).read("archive_events"))


def archive_live_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, archive-only and live-only events per repo and week."""
    inputs = Inputs(spark, data_dir)
    live_events = events.filter_countable(inputs.live_events(), inputs.watchlist)
    return audits.reconcile(events.filter_dated(inputs.bronze()), live_events)


def watchlist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the watchlist for names that are unmatched, wrongly cased or unknown to the API."""
    inputs = Inputs(spark, data_dir)
    return audits.watchlist_matches(
        inputs.watchlist,
        inputs.read("archive_events"),
        inputs.read("stored_events"),
        inputs.read("api_pages"),
    )


def approx_watchlist_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most active repos that are not on the watchlist."""
    inputs = Inputs(spark, data_dir)
    return summaries.watchlist_candidates(
        inputs.read("archive_events"), inputs.watchlist
    )


def duplicate_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events delivered more than once, and whether the duplicates differ."""
    inputs = Inputs(spark, data_dir)
    return audits.duplicate_messages(inputs.messages(), inputs.read("stored_events"))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure live data freshness as approximate daily percentiles of event-to-arrival lag."""
    return summaries.arrival_lag(Inputs(spark, data_dir).messages())

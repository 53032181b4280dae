"""Queries that ingest the hourly dumps into bronze and backfill the live pipeline."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.times import as_utc
from ebbwatch.jobs.backfill import backfill_raw_table, replay_archive
from ebbwatch.jobs.rebuild import rebuild, write_bronze
from ebbwatch.jobs.retention import RETENTION_DAYS, apply_bronze_retention
from ebbwatch.operators.events import parse_dump_lines
from ebbwatch.operators.messages import decode_messages
from ebbwatch.operators.watchlist import Watchlist
from ebbwatch.plans.inputs import Inputs
from ebbwatch.sources.files import read_dump_lines, read_watchlist_lines
from ebbwatch.sources.tables import bronze_table, weekly_table
from ebbwatch.sources.topics import FolderTopic
from ebbwatch.streaming.dumps import start_dump_loader


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events in the dump files with string fields, skipping corrupt lines."""
    lines = read_dump_lines(spark, Inputs(spark, data_dir).replay_dumps())
    return parse_dump_lines(lines).select(
        "id",
        "type",
        F.col("repo.name").alias("repo_name"),
        F.col("actor.login").alias("actor_login"),
        "created_at",
        "payload",
    )


def watchlist_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repo name in the watchlist file with its occurrence count."""
    path = Inputs(spark, data_dir).replay_watchlist()
    return Watchlist(read_watchlist_lines(spark, path)).listings()


def archive_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze and the weekly table from dump files, and return the weekly table."""
    inputs = Inputs(spark, data_dir)
    bronze_path = inputs.scratch / "bronze"
    weekly_path = inputs.scratch / "weekly"
    rebuild(
        spark,
        inputs.replay_dumps(),
        inputs.replay_watchlist(),
        bronze_path,
        weekly_path,
    )
    return weekly_table(spark, weekly_path).read()


def archive_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tracked archive events for watched repos to bronze, and return the table."""
    inputs = Inputs(spark, data_dir)
    bronze = bronze_table(spark, inputs.scratch / "bronze")
    write_bronze(inputs.bronze(), bronze)
    return bronze.read()


def stream_dumps_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dump files in micro-batches, and return the bronze rows without payloads."""
    inputs = Inputs(spark, data_dir)
    path = inputs.scratch / "bronze"
    checkpoint = inputs.scratch / "checkpoint"
    dumps = inputs.replay_dumps()
    trigger = inputs.pace("archive_lines")
    start_dump_loader(
        spark, dumps, inputs.watchlist, path, checkpoint, trigger
    ).awaitTermination()
    return bronze_table(spark, path).read().drop("payload")


def bronze_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 3, 3, tzinfo=UTC),
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write bronze, retain the last ``days`` days, and count removed and kept rows by type."""
    inputs = Inputs(spark, data_dir)
    path = inputs.scratch / "bronze"
    write_bronze(inputs.bronze(), bronze_table(spark, path))
    return apply_bronze_retention(spark, path, as_utc(as_of).date(), days)


def archive_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to a topic, and return the messages with their decoded fields."""
    inputs = Inputs(spark, data_dir)
    topic = FolderTopic(spark, inputs.scratch / "topic")
    replay_archive(inputs.read("archive_events"), inputs.watchlist, topic)
    return decode_messages(topic.read())


def backfill_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw table from the dumps, and return it with inserted rows flagged."""
    inputs = Inputs(spark, data_dir)
    raw = inputs.copy_raw_table()
    backfill_raw_table(inputs.read("archive_lines"), inputs.watchlist, raw)
    existing_ids = inputs.read("stored_events").select(
        "id", F.lit(False).alias("inserted")
    )
    return raw.read().join(existing_ids, "id", "left").fillna({"inserted": True})

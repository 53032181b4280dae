"""Validate topic messages and convert them to rows of the raw-event table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.text import numeric_id
from ebbwatch.functions.times import parse_instant
from ebbwatch.operators.events import with_header
from ebbwatch.operators.ordering import first_per_key
from ebbwatch.schemas import POSITION_COLUMNS


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``value`` into typed columns and add a rejection ``reason``, null if valid.

    Only the id is required. The repo and timestamp are optional, but must be valid if present.
    Messages are never rejected for their event type, watchlist membership or age.
    """
    parsed = with_header(messages, "value").withColumns(
        {
            "id": numeric_id(F.col("event.id")),
            "event_type": F.col("event.type"),
            "repo_name": F.col("event.repo.name"),
            "created_at": parse_instant(F.col("event.created_at")),
        }
    )
    has_repo_field = F.array_contains(F.json_object_keys("value"), "repo")
    reason = (
        F.when(F.col("event").isNull(), "bad_json")
        .when(F.col("id").isNull(), "bad_id")
        .when(F.col("event.repo").isNull() & has_repo_field, "bad_repo")
        .when(
            F.col("event.created_at").isNotNull() & F.col("created_at").isNull(),
            "bad_timestamp",
        )
    )
    return parsed.withColumn("reason", reason).drop("event")


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the messages that passed validation."""
    return validated.filter(F.col("reason").isNull()).drop("reason")


def to_quarantine_rows(validated: DataFrame) -> DataFrame:
    """Convert the messages that failed validation to quarantine rows."""
    rejected = validated.filter(F.col("reason").isNotNull())
    return rejected.select(*POSITION_COLUMNS, "arrived_at", "value", "reason")


def deduplicate_messages(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the typed columns and any ``extra_cols`` of the first valid message per id."""
    columns = ["id", "event_type", "repo_name", "created_at", *extra_cols]
    valid_messages = filter_valid(validated).select(*columns, *POSITION_COLUMNS)
    return first_per_key(valid_messages, "id", POSITION_COLUMNS).select(columns)


def to_raw_events(validated: DataFrame) -> DataFrame:
    """Convert the first valid message per id to a row of the raw-event table."""
    return deduplicate_messages(validated, "value").withColumnRenamed(
        "value", "payload"
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Return the consumer view: each event's fields as strings, plus the message's ``value``."""
    return with_header(messages, "value").select(
        "event.id",
        F.col("event.type").alias("event_type"),
        F.col("event.repo.name").alias("repo_name"),
        F.col("event.actor.login").alias("actor_login"),
        "event.created_at",
        "value",
    )

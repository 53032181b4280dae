"""Parse, filter and flatten JSON or structured events into typed rows for aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.strict_json import field_json, is_json, parse_object
from ebbwatch.functions.text import numeric_id
from ebbwatch.functions.times import parse_instant, utc_date
from ebbwatch.operators.columns import with_column_once
from ebbwatch.operators.watchlist import Watchlist
from ebbwatch.schemas import TRACKED_TYPES

_HEADER_SCHEMA = (
    "id: string, type: string, repo: struct<name: string>, actor: struct<login: string>, "
    "created_at: string"
)
_ENVELOPE_SCHEMA = (
    "id: string, type: string, repo: struct<id: bigint, name: string>, "
    "actor: struct<id: bigint, login: string>, created_at: string"
)

# Dump files are named by date and hour, e.g. 2025-03-04-7.json.gz.
_DUMP_NAME_PATTERN = r"\A(\d{4}-\d\d-\d\d)-(\d\d?)\."


def with_header(df: DataFrame, json_col: str) -> DataFrame:
    """Add an ``event`` struct of header fields (no payload), null unless given a JSON object."""
    return with_column_once(df, "event", parse_object(F.col(json_col), _HEADER_SCHEMA))


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into event fields, dropping lines that are not valid JSON objects."""
    return _with_payloads(_parse_envelopes(lines))


def to_archive(lines: DataFrame) -> DataFrame:
    """Parse lines to ``schemas.ARCHIVE_EVENTS_SCHEMA``, taking ``dump_hour`` from ``file_name``."""
    day, hour = (
        F.regexp_extract("file_name", _DUMP_NAME_PATTERN, group) for group in (1, 2)
    )
    hour_start = F.concat(day, F.lit("T"), F.lpad(hour, 2, "0"), F.lit(":00:00Z"))
    events = parse_dump_lines(lines).withColumn("dump_hour", parse_instant(hour_start))
    return events.drop(*lines.columns)


def flatten_events(events: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Flatten archive events to the bronze schema plus ``extra_cols``. Bad values become null."""
    flattened = events.select(
        F.col("repo.name").alias("repo_name"),
        "type",
        F.col("created_at").alias("event_ts"),
        F.lit(None).alias("event_date"),
        F.col("actor.login").alias("actor_login"),
        "payload",
        numeric_id(F.col("id")).alias("id"),
        *extra_cols,
    )
    parsed = with_column_once(flattened, "event_ts", parse_instant(F.col("event_ts")))
    return parsed.withColumn("event_date", utc_date("event_ts"))


def from_raw(raw_events: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the live table's core columns under their bronze names, followed by ``extra_cols``."""
    renamed = raw_events.withColumnsRenamed(
        {"event_type": "type", "created_at": "event_ts"}
    )
    return renamed.select("repo_name", "type", "event_ts", "id", *extra_cols)


def filter_tracked(
    events: DataFrame, event_types: Sequence[str] = TRACKED_TYPES
) -> DataFrame:
    """Keep events whose ``type`` exactly matches one of ``event_types``."""
    return events.filter(F.col("type").isin(*event_types))


def filter_dated(events: DataFrame) -> DataFrame:
    """Drop flattened events with a null timestamp, which cannot be assigned to a week."""
    return events.filter(F.col("event_ts").isNotNull())


def filter_countable(events: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Keep flattened events used for features: tracked type, non-null timestamp, watched repo."""
    return watchlist.keep(filter_dated(filter_tracked(events)))


def to_bronze(events: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Flatten tracked archive events of watched repos, keeping duplicates and null timestamps."""
    return flatten_events(_filter_tracked_and_watched(events, watchlist))


def dump_lines_to_bronze(
    lines: DataFrame, watchlist: Watchlist, *extra_cols: Column | str
) -> DataFrame:
    """Convert dump lines to bronze like ``to_bronze``, extracting payloads only after filtering."""
    return flatten_events(
        _with_payloads(_filter_tracked_and_watched(_parse_envelopes(lines), watchlist)),
        *extra_cols,
    )


def to_messages(archive_events: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Serialize tracked archive events of watched repos as single-line JSON messages.

    The dump hour is used as the arrival time. The payload is embedded as raw text so that
    re-serialization cannot alter its values.
    """
    events = _filter_tracked_and_watched(archive_events, watchlist)
    payload = F.when(
        is_json(F.col("payload")), F.regexp_replace("payload", r"[\r\n]", " ")
    )
    header = F.to_json(F.struct("id", "type", "actor", "repo", "created_at"))
    header_tail = F.substr(header, F.lit(2))
    value = F.concat(
        F.lit('{"payload":'), payload.otherwise("null"), F.lit(","), header_tail
    )
    return events.select(
        F.unix_seconds("dump_hour").alias("seq"),
        F.monotonically_increasing_id().alias("slot"),
        F.col("dump_hour").alias("arrived_at"),
        value.alias("value"),
    )


def _filter_tracked_and_watched(events: DataFrame, watchlist: Watchlist) -> DataFrame:
    return watchlist.keep(
        filter_tracked(events).withColumn("repo_name", F.col("repo.name"))
    )


def _parse_envelopes(lines: DataFrame) -> DataFrame:
    parsed = with_column_once(
        lines, "event", parse_object(F.col("line"), _ENVELOPE_SCHEMA)
    )
    events = parsed.filter(F.col("event").isNotNull())
    return events.select("event.*", F.lit(None).alias("payload"), *lines.columns)


def _with_payloads(envelopes: DataFrame) -> DataFrame:
    return envelopes.withColumn("payload", field_json(F.col("line"), "payload"))

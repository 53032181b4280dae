"""Timestamp, date and week helpers that use UTC regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS = 1_000_000

# Seconds from the Unix epoch (a Thursday) to the following Monday.
_FIRST_MONDAY_OFFSET = 4 * DAY

_TZ_OFFSET_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_STANDARD_ISO_PATTERN = (
    rf"\A\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:{_TZ_OFFSET_PATTERN})\z"
)
# Separators, seconds and the offset are optional. Also accepts a space for T and a decimal comma.
_LENIENT_ISO_PATTERN = rf"\A(\d{{4}})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?({_TZ_OFFSET_PATTERN})?\z"


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, defaulting to UTC. Returns null for invalid input.

    The format is validated first because a plain cast also accepts time zone names, a bare year,
    or a bare time, which it resolves against the date the job runs.
    """
    reformatted = F.regexp_replace(text, _LENIENT_ISO_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8")
    with_seconds = F.replace(reformatted, F.lit(":."), F.lit(":00."))
    with_zone = F.regexp_replace(with_seconds, r"\.\d*\z", "$0Z")
    normalized = F.when(text.rlike(_STANDARD_ISO_PATTERN), text).when(
        text.rlike(_LENIENT_ISO_PATTERN), with_zone
    )
    return normalized.try_cast("timestamp")


def period_start(timestamp: Column | str, seconds: int, origin: int = 0) -> Column:
    """Truncate the timestamp to the start of its period of ``seconds``, aligned to ``origin``."""
    epoch = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch - F.pmod(epoch - origin, F.lit(seconds)))


def week_start(timestamp: Column | str) -> Column:
    """Truncate the timestamp to Monday 00:00 UTC."""
    return period_start(timestamp, WEEK, _FIRST_MONDAY_OFFSET)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to the timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * MICROS
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def periods_between(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Count the periods of ``seconds`` from ``start`` to ``end``, rounded down."""
    elapsed = micros_between(start, end)
    period = F.lit(seconds * MICROS)
    return F.call_function("div", elapsed - F.pmod(elapsed, period), period)


def within_hours_before(timestamp: Column, end: Column, hours: Column | int) -> Column:
    """Check whether the timestamp is in the half-open interval ``[end - hours, end)``."""
    return (timestamp >= add_seconds(end, -hours * HOUR)) & (timestamp < end)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def get_week_start(dt: datetime) -> datetime:
    """Truncate a Python datetime to Monday 00:00 UTC, as ``week_start`` does for columns."""
    midnight = as_utc(dt).replace(hour=0, minute=0, second=0, microsecond=0)
    return midnight - timedelta(days=midnight.weekday())

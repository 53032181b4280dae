"""Parse events API responses and measure polling coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.strict_json import array_elements, parse_objects
from ebbwatch.functions.times import parse_instant
from ebbwatch.operators.columns import with_column_once
from ebbwatch.operators.events import filter_tracked
from ebbwatch.operators.ordering import first_per_key, with_previous_row
from ebbwatch.operators.watchlist import Watchlist
from ebbwatch.sources.scratch import materialize

# Events API constants: status codes, the default wait when a rate-limited response does not
# specify one, and the maximum number of events per page.
HTTP_OK = 200
HTTP_NOT_FOUND = 404
RATE_LIMIT_STATUSES = (403, 429)
DEFAULT_WAIT_SECONDS = 30
PAGE_SIZE = 100

# Request outcomes other than 'ok'.
FAILURE_OUTCOMES = ("not_found", "rate_limited", "failed")

_ID_AND_TYPE = "id: string, type: string"


def parse_pages(pages: DataFrame, fields: str = _ID_AND_TYPE) -> DataFrame:
    """Replace each body with an ``outcome`` and, if 'ok', the ``fields`` of its ``events``."""
    status = F.col("http_status")
    events = F.when(status == HTTP_OK, parse_objects(F.col("body"), fields))
    outcome = (
        F.when(F.col("events").isNotNull(), "ok")
        .when(status == HTTP_NOT_FOUND, "not_found")
        .when(status.isin(*RATE_LIMIT_STATUSES), "rate_limited")
        .otherwise("failed")
    )
    return (
        with_column_once(pages, "events", events)
        .withColumn("outcome", outcome)
        .drop("body")
    )


def page_events(pages: DataFrame) -> DataFrame:
    """Explode successful pages into one row per element. Non-object elements have null fields."""
    parsed = parse_pages(
        pages, f"{_ID_AND_TYPE}, repo: struct<name: string>, created_at: string"
    )
    return _explode_events(parsed).select(
        "poll_id",
        "element_no",
        F.col("repo_name").alias("polled_repo"),
        "fetched_at",
        "event.id",
        F.col("event.type").alias("event_type"),
        F.col("event.repo.name").alias("repo_name"),
        parse_instant(F.col("event.created_at")).alias("created_at"),
    )


def deduplicate_page_events(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the first element per id string: id, type, poll_id, element_no and ``extra_cols``."""
    events = _explode_events(parsed).select(
        "event.id", "event.type", "poll_id", "element_no", *extra_cols
    )
    return first_per_key(
        events.filter(F.col("id").isNotNull()), "id", ["poll_id", "element_no"]
    )


def page_elements(pages: DataFrame) -> DataFrame:
    """Return each element's ``id`` and ``message``, and the ``outcome`` of its page.

    A page without elements produces one row with a null id. Supports streaming input.
    """
    parsed = parse_pages(pages.withColumn("source", F.col("body")))
    json_strings = F.when(F.col("events").isNotNull(), array_elements(F.col("source")))
    elements = F.arrays_zip(F.col("events").alias("event"), json_strings.alias("value"))
    message = F.struct(
        F.col("element.event.type").alias("type"),
        F.col("poll_id").alias("seq"),
        "slot",
        F.col("fetched_at").alias("arrived_at"),
        F.col("element.value").alias("value"),
    )
    exploded = parsed.select("*", F.posexplode_outer(elements).alias("slot", "element"))
    return exploded.select("element.event.id", "outcome", message.alias("message"))


def deduplicate_elements(elements: DataFrame) -> DataFrame:
    """Return the first message per id string in ``page_elements``, with its ``id`` and ``type``.

    Rows with a null id are grouped by page ``outcome``, and ``rows`` counts those pages or
    elements. This yields both the events and the failures in a single pass.
    """
    first_message = F.min_by("message", F.struct("message.seq", "message.slot"))
    return (
        elements.groupBy("id", "outcome")
        .agg(first_message.alias("first"), F.count("*").alias("rows"))
        .select("id", "outcome", "rows", "first.*")
    )


def cycle_counts(pages: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Count requests, failures by cause, wait seconds and published events per polling cycle."""
    outcome = F.col("outcome")
    wait = F.when(
        outcome == "rate_limited",
        F.coalesce("retry_after", F.lit(DEFAULT_WAIT_SECONDS)),
    )
    parsed = materialize(parse_pages(pages))
    requests = parsed.groupBy("cycle_no").agg(
        F.count("*").alias("polls"),
        F.count_if(outcome == "not_found").alias("not_found"),
        F.count_if(outcome == "rate_limited").alias("rate_limited"),
        F.count_if(outcome == "failed").alias("failed"),
        F.sum(wait.otherwise(0)).alias("wait_seconds"),
    )
    events = deduplicate_page_events(watchlist.keep(parsed), "cycle_no")
    published = (
        filter_tracked(events).groupBy("cycle_no").agg(F.count("*").alias("published"))
    )
    return requests.join(published, "cycle_no", "left").fillna({"published": 0})


def compute_page_overlap(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Compare each successful page with the previous one for the same repo.

    If a full page shares no ids with the previous page, events may have been missed between polls.
    """
    ok_pages = (
        parse_pages(pages, "id: string")
        .filter(F.col("outcome") == "ok")
        .select(
            "poll_id",
            "repo_name",
            F.array_distinct(F.array_compact("events.id")).alias("ids"),
            F.size("events").alias("elements"),
        )
    )
    previous_ids = F.coalesce("previous.ids", F.array().cast("array<string>"))
    possible_gap = (F.col("elements") >= page_size) & ~F.arrays_overlap(
        "ids", previous_ids
    )
    return with_previous_row(materialize(ok_pages), "repo_name", "poll_id").select(
        "poll_id",
        "repo_name",
        F.col("previous.poll_id").alias("previous_poll_id"),
        "elements",
        F.size(F.array_except("ids", previous_ids)).alias("new_ids"),
        (F.col("previous").isNotNull() & possible_gap).alias("possible_loss"),
    )


def _explode_events(parsed: DataFrame) -> DataFrame:
    return parsed.select("*", F.posexplode("events").alias("element_no", "event"))

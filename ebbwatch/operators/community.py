"""Per-repo maintainer activity and responsiveness metrics, computed from flattened events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.strict_json import parse_object
from ebbwatch.functions.times import (
    DAY,
    HOUR,
    MICROS,
    as_utc,
    micros_between,
    periods_between,
)
from ebbwatch.operators.columns import with_column_once
from ebbwatch.operators.events import filter_dated, from_raw, filter_tracked
from ebbwatch.operators.joins import skew_join
from ebbwatch.operators.ordering import with_row_number
from ebbwatch.operators.watchlist import Watchlist
from ebbwatch.schemas import COMMENT, ISSUE, PULL_REQUEST, PUSH
from ebbwatch.sources.scratch import materialize

_BOT_SUFFIX = "[bot]"
_ISSUE_KEY = ("repo_name", "number")


def maintainer_concentration(events: DataFrame) -> DataFrame:
    """Aggregate non-bot pushes per repo, including the top pusher's share and last push time."""
    pushers = (
        filter_dated(filter_tracked(events, [PUSH]))
        .filter(~F.col("actor_login").endswith(_BOT_SUFFIX))
        .groupBy("repo_name", "actor_login")
        .agg(F.count("*").alias("pushes"), F.max("event_ts").alias("last_push_at"))
    )
    top_pusher = F.min(F.struct(-F.col("pushes"), "actor_login", "last_push_at"))
    return pushers.groupBy("repo_name").agg(
        F.sum("pushes").alias("pushes"),
        F.count("*").alias("pushers"),
        top_pusher["actor_login"].alias("top_login"),
        (F.max("pushes") / F.sum("pushes")).alias("top_share"),
        top_pusher["last_push_at"].alias("top_last_push_at"),
    )


def issue_response_times(events: DataFrame) -> DataFrame:
    """Return each opened issue's ``wait``: microseconds until its first non-author comment."""
    login = F.col("actor_login")
    is_opening = F.col("type") == ISSUE
    issue_events = materialize(_openings_and_comments(events))
    earliest = F.min(F.struct("event_ts", login.isNull().alias("is_anonymous"), login))
    openings = (
        issue_events.filter(is_opening)
        .groupBy(*_ISSUE_KEY)
        .agg(earliest.alias("opening"))
    )
    wait = micros_between("opening.event_ts", "event_ts")
    is_non_author = login.isNotNull() & ~login.eqNullSafe(F.col("opening.actor_login"))
    return (
        skew_join(issue_events, openings, _ISSUE_KEY, "inner")
        .groupBy(*_ISSUE_KEY)
        .agg(
            F.min(F.when(~is_opening & is_non_author & (wait >= 0), wait)).alias("wait")
        )
    )


def issue_responsiveness(events: DataFrame) -> DataFrame:
    """Return opened and unanswered issue counts and the exact median response hours per repo.

    The median is computed from row numbers because Spark's built-in median buffers all of a
    repo's response times in one task.
    """
    is_answered = F.col("answered")
    issues = materialize(
        issue_response_times(events).withColumn("answered", F.col("wait").isNotNull())
    )
    ranked = with_row_number(issues, ["repo_name", "answered"], ["wait", "number"])
    is_median_row = (2 * F.col("place") - F.col("group_size")).between(0, 2)
    return ranked.groupBy("repo_name").agg(
        F.count("*").alias("opened"),
        F.count_if(~is_answered).alias("unanswered"),
        (F.avg(F.when(is_median_row, F.col("wait"))) / (HOUR * MICROS)).alias(
            "median_answer_hours"
        ),
    )


def open_pull_requests(
    archived_events: DataFrame,
    raw_events: DataFrame,
    watchlist: Watchlist,
    as_of: datetime,
) -> DataFrame:
    """Return watched repos' pull requests opened before ``as_of`` and still open at that time.

    A pull request is closed if it has a close event at or after its latest open or reopen event.
    Only min and max timestamps are used, so duplicates and overlap between the two sources do not
    affect the result.
    """
    as_of, payload_schema = F.lit(as_utc(as_of)), "action: string, number: bigint"

    def extract_actions(events: DataFrame, details: Column) -> DataFrame:
        prior_events = filter_tracked(events, [PULL_REQUEST]).filter(
            F.col("event_ts") < as_of
        )
        parsed = with_column_once(prior_events, "details", details)
        return parsed.select(
            "repo_name", "event_ts", "details.action", "details.number"
        )

    def action_ts(*actions: str) -> Column:
        return F.when(F.col("action").isin(*actions), F.col("event_ts"))

    nested_payload = parse_object(
        F.col("payload"), f"payload: struct<{payload_schema}>"
    )["payload"]
    pull_requests = (
        extract_actions(archived_events, parse_object(F.col("payload"), payload_schema))
        .union(extract_actions(from_raw(raw_events, "payload"), nested_payload))
        .filter(F.col("number").isNotNull())
        .groupBy("repo_name", F.col("number").alias("pr_number"))
        .agg(
            F.min(action_ts("opened")).alias("opened_at"),
            (
                F.max(action_ts("closed")) >= F.max(action_ts("opened", "reopened"))
            ).alias("closed"),
        )
        .filter("opened_at IS NOT NULL AND closed IS NOT TRUE")
    )
    open_prs = materialize(watchlist.keep(pull_requests.drop("closed")))
    backlogs = open_prs.groupBy("repo_name").agg(F.count("*").alias("repo_backlog"))
    prs_with_age = open_prs.withColumn(
        "age_days", periods_between("opened_at", as_of, DAY)
    )
    return skew_join(prs_with_age, backlogs, ["repo_name"], "inner")


def _openings_and_comments(events: DataFrame) -> DataFrame:
    details = parse_object(
        F.col("payload"), "action: string, issue: struct<number: bigint>"
    )
    return (
        with_column_once(
            filter_dated(filter_tracked(events, [ISSUE, COMMENT])), "details", details
        )
        .filter((F.col("type") == COMMENT) | (F.col("details.action") == "opened"))
        .select("repo_name", "details.issue.number", "type", "event_ts", "actor_login")
        .filter(F.col("number").isNotNull())
    )

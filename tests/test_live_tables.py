"""Test that streaming output tables are correct after every micro-batch and after a crash."""

import pytest

from ebbwatch.plans import dashboard, risk, signals
from ebbwatch.schemas import PUSH, RAW_EVENTS_SCHEMA, RELEASE
from ebbwatch.sources.tables import raw_table
from ebbwatch.sources.topics import FolderTopic
from ebbwatch.streaming import indicators, silence
from tests.building import utc_datetime, event, make_df, publish_messages
from tests.comparing import collect_rows

QUERIES = [
    (dashboard, dashboard.stream_live_feed),
    (signals, signals.stream_activity_windows),
    (signals, signals.stream_momentum),
    (signals, signals.stream_silence_alerts),
]


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


def test_live_feed_includes_already_ingested_events(spark, tmp_path, topic):
    raw = raw_table(spark, str(tmp_path / "raw"))
    table = indicators.feed_table(spark, str(tmp_path / "feed"))
    raw.create_if_missing()
    for event_id in (1, 2):
        raw.insert_absent(
            make_df(
                RAW_EVENTS_SCHEMA,
                [(event_id, PUSH, "as/stored", utc_datetime("2025-03-10"), "{}")],
            )
        )
        publish_messages(topic, event_id, "2025-03-11", event(event_id))
        indicators.start_live_feed(
            topic, raw, table, str(tmp_path / "progress")
        ).awaitTermination()
    assert collect_rows(table.read(), "id", "repo_name") == [
        (1, "as/stored"),
        (2, "as/stored"),
    ]


def test_inactivity_alert_opens_closes_splits_and_is_retracted(spark, tmp_path, topic):
    table = silence.inactivity_table(spark, str(tmp_path / "silences"))

    def run_batch(seq, arrived_at, message):
        publish_messages(topic, seq, arrived_at, message)
        silence.start_inactivity_alerts(
            topic, table, str(tmp_path / "progress")
        ).awaitTermination()
        alerts = collect_rows(
            silence.read_inactivity_alerts(table), "silent_from", "silent_until"
        )
        return [(start.day, end and end.day) for start, end in alerts]

    def make_event_on_day(day, **fields):
        return event(day, time=f"2025-03-{day:02}T00:00:00Z", **fields)

    assert run_batch(1, "2025-03-04", make_event_on_day(1)) == []
    assert run_batch(2, "2025-03-04 00:00:01", "no event, but time passes") == [
        (1, None)
    ]
    assert run_batch(3, "2025-03-01", make_event_on_day(2, kind=RELEASE)) == [(1, None)]
    assert run_batch(4, "2025-03-09", make_event_on_day(9)) == [(1, 9)]
    assert run_batch(5, "2025-03-09", make_event_on_day(5)) == [(1, 5), (5, 9)]
    assert run_batch(6, "2025-03-09", make_event_on_day(3)) == [(5, 9)]


def test_momentum_decreases_for_repo_without_new_messages(spark, tmp_path, topic):
    table = indicators.momentum_table(spark, str(tmp_path / "momentum"))
    baselines_df = make_df("repo_name string, baseline double", [("acme/api", 2.0)])

    def run_batch(seq, arrived_at, *messages):
        publish_messages(topic, seq, arrived_at, *messages)
        checkpoint_dir = str(tmp_path / "progress")
        indicators.start_momentum(
            topic, baselines_df, table, checkpoint_dir
        ).awaitTermination()
        return collect_rows(table.read(), "as_of", "live_pushes", "momentum")

    assert run_batch(0, "2025-03-11", event(1), event(2), event(3)) == [
        (utc_datetime("2025-03-11"), 3, 5.0)
    ]
    assert run_batch(3, "2025-03-14", "no event") == [
        (utc_datetime("2025-03-14"), 0, -2.0)
    ]
    latest_revision = table.revisions.current()
    assert latest_revision.read(
        latest_revision.folders("pushes"), "repo_name string"
    ).isEmpty()

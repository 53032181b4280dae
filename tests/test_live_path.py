"""Restart and crash recovery tests for the relay, deduplication, ingestion and the dump loader."""

import gzip
import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from ebbwatch.operators.messages import decode_messages
from ebbwatch.schemas import BRONZE_SCHEMA, FORK, PAGES_SCHEMA, PUSH, RELEASE
from ebbwatch.sources import scratch
from ebbwatch.sources.database import in_process_database
from ebbwatch.sources.revisions import Revision
from ebbwatch.sources.tables import bronze_table, quarantine_table, raw_table
from ebbwatch.sources.topics import FolderTopic
from ebbwatch.streaming.dedup import start_deduplication
from ebbwatch.streaming.dumps import start_dump_loader
from ebbwatch.streaming.relay import RelayReport, start_relay
from ebbwatch.streaming.runner import Pace
from tests.building import (
    utc_datetime,
    event,
    make_df,
    make_page,
    publish_messages,
    make_watchlist,
)
from tests.comparing import collect_rows

ONE_FILE_PER_BATCH = Pace(batch_limit=1)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def quarantine(spark, tmp_path):
    return quarantine_table(spark, str(tmp_path / "quarantine"))


@pytest.fixture(params=["folder", "database"])
def raw(spark, tmp_path, request):
    if request.param == "folder":
        return raw_table(spark, str(tmp_path / "raw"))
    return raw_table(spark, "db:raw_events", in_process_database(spark))


@pytest.fixture
def relay_pages(spark, tmp_path, topic):
    """Write pages as one batch, run the relay until it catches up, and return its reports."""
    landing_dir = str(tmp_path / "pages")
    checkpoint_dir = str(tmp_path / "progress")

    def run_relay(*pages):
        reports = []
        watchlist = make_watchlist("acme/api")
        make_df(PAGES_SCHEMA, pages).coalesce(1).write.parquet(
            landing_dir, mode="append"
        )
        query = start_relay(
            spark, landing_dir, watchlist, topic, checkpoint_dir, report=reports.append
        )
        query.awaitTermination()
        return reports

    return run_relay


def read_event_ids(topic):
    return [
        event_id for (event_id,) in collect_rows(decode_messages(topic.read()), "id")
    ]


def test_relay_publishes_exactly_once_despite_crash_after_publish(
    spark, tmp_path, topic, monkeypatch
):
    landing_dir, reports = str(tmp_path / "pages"), []

    def run_relay(*pages):
        if pages:
            make_df(PAGES_SCHEMA, pages).coalesce(1).write.json(
                landing_dir, mode="append"
            )
        watchlist = make_watchlist("acme/api")
        checkpoint_dir = str(tmp_path / "progress")
        start_relay(
            spark,
            landing_dir,
            watchlist,
            topic,
            checkpoint_dir,
            report=reports.append,
            page_format="json",
        ).awaitTermination()

    def publish_and_crash(messages, delivery):
        FolderTopic.publish(topic, messages, delivery)
        raise InterruptedError

    run_relay(make_page(1, event("1"), event("2"), event("9", RELEASE)))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(topic, "publish", publish_and_crash)
        run_relay(make_page(2, event(2), event("3")))
    run_relay()
    late_event = event("4", time="2015-01-01T00:00:00Z")
    run_relay(
        make_page(3, event("1"), late_event, event("9")),
        make_page(4, event("5"), repo_name="a/b"),
    )
    run_relay(
        make_page(5, status=404), make_page(6, status=429), make_page(7, status=None)
    )
    assert read_event_ids(topic) == ["1", "2", "3", "4"]
    assert reports == [
        RelayReport(0, 2, {}),
        RelayReport(1, 1, {}),
        RelayReport(2, 1, {}),
        RelayReport(3, 0, {"not_found": 1, "rate_limited": 1, "failed": 1}),
    ]


def test_first_relay_batch_does_not_reread_backlog_or_ids(
    topic, relay_pages, monkeypatch
):
    monkeypatch.delattr(scratch, "_stored")
    monkeypatch.delattr(Revision, "read")
    assert relay_pages(make_page(1, event("1"), event("2"))) == [RelayReport(0, 2, {})]
    assert read_event_ids(topic) == ["1", "2"]


def test_first_relay_batch_reports_failed_pages_on_retry_after_crash(
    topic, relay_pages, monkeypatch
):
    def publish_and_crash(messages, delivery):
        FolderTopic.publish(topic, messages, delivery)
        raise InterruptedError

    # Synthetic elements: a duplicate id, a missing id, a missing type and non-object values.
    malformed_page = make_page(
        1, event("1"), event("1", FORK), event(None), event("2", None), "null", "7"
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(topic, "publish", publish_and_crash)
        relay_pages(
            malformed_page,
            make_page(2),
            make_page(3, event("2")),
            make_page(4, status=None),
            make_page(5, status=404),
        )
    failures = {"not_found": 1, "failed": 1}
    assert relay_pages() == [RelayReport(0, 1, failures), RelayReport(1, 0, {})]
    assert collect_rows(decode_messages(topic.read()), "id", "event_type") == [
        ("1", PUSH)
    ]


def test_relay_handles_empty_first_batch(topic, relay_pages):
    assert relay_pages() == [RelayReport(0, 0, {})]
    assert relay_pages(make_page(1, event("1"))) == [RelayReport(1, 1, {})]
    assert read_event_ids(topic) == ["1"]


def test_deduplication_state_persists_across_restarts_until_expiry(
    spark, tmp_path, topic, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    output_topic = FolderTopic(spark, str(tmp_path / "passed"))
    checkpoint_dir = str(tmp_path / "progress")

    def run_and_get_state_keys(seq, arrived_at, *event_ids):
        publish_messages(topic, seq, arrived_at, *map(event, event_ids))
        start_deduplication(topic, output_topic, checkpoint_dir).awaitTermination()
        return {
            event_id
            for (event_id,) in collect_rows(
                spark.read.load(checkpoint_dir, "statestore"), "key.id"
            )
        }

    assert run_and_get_state_keys(10, "2025-03-11 00:00", "a", "a", "b") == {"a", "b"}
    assert run_and_get_state_keys(20, "2025-03-11 01:59:59", "a", "c") == {
        "a",
        "b",
        "c",
    }
    assert run_and_get_state_keys(30, "2025-03-11 03:59:58", "c") == {"a", "b", "c"}
    assert run_and_get_state_keys(40, "2025-03-11 04:00", "a") == {"a", "c"}
    assert run_and_get_state_keys(50, "2025-03-10 00:00", "arrives-out-of-order") == {
        "a",
        "c",
    }
    assert run_and_get_state_keys(60, "2025-03-12 00:00", "d") == {"d"}
    assert collect_rows(output_topic.read(), "seq") == [
        (10,),
        (12,),
        (21,),
        (40,),
        (50,),
        (60,),
    ]


def test_deduplication_recovers_from_crash_after_publish(
    spark, tmp_path, topic, monkeypatch
):
    output_topic = FolderTopic(spark, str(tmp_path / "passed"))
    checkpoint_dir = str(tmp_path / "progress")

    def publish_and_crash(messages, delivery):
        FolderTopic.publish(output_topic, messages, delivery)
        raise InterruptedError

    publish_messages(topic, 0, "2025-03-11", event("a"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(output_topic, "publish", publish_and_crash)
        start_deduplication(topic, output_topic, checkpoint_dir).awaitTermination()
    publish_messages(topic, 1, "2025-03-11", event("a"), event("b"))
    start_deduplication(topic, output_topic, checkpoint_dir).awaitTermination()
    assert collect_rows(output_topic.read(), "seq") == [(0,), (2,)]


def test_two_streams_can_publish_to_one_topic(spark, tmp_path, topic):
    for name in "ab":
        source_topic = FolderTopic(spark, str(tmp_path / name))
        publish_messages(source_topic, 0, "2025-03-11", event(name))
        start_deduplication(
            source_topic, topic, str(tmp_path / f"progress-{name}")
        ).awaitTermination()
    assert read_event_ids(topic) == ["a", "b"]


def test_loader_ingests_each_dump_once_regardless_of_file_age(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    bronze = bronze_table(spark, str(tmp_path / "bronze"))
    landing_dir.mkdir()

    def run_loader():
        output_paths = bronze.folder.path, str(tmp_path / "progress")
        start_dump_loader(
            spark, str(landing_dir), make_watchlist("acme/api"), *output_paths
        ).awaitTermination()

    (landing_dir / "new.json").write_text(
        event(1, payload={"size": 2}) + "\nnot an event"
    )
    run_loader()
    (landing_dir / "old.json.gz").write_bytes(gzip.compress(event(2, FORK).encode()))
    os.utime(landing_dir / "old.json.gz", (1_000_000_000, 1_000_000_000))
    run_loader()
    run_loader()
    loaded_rows = collect_rows(bronze.read(), "id", "type", "payload")
    assert loaded_rows == [(1, PUSH, '{"size":2}'), (2, FORK, None)]

import gzip
import json
from dataclasses import fields
from datetime import date

import pytest

from ebbwatch import schemas
from ebbwatch.jobs.backfill import backfill_raw_table
from ebbwatch.jobs.dashboard import refresh_dashboard
from ebbwatch.jobs.modelling import ScoresTable, write_scores
from ebbwatch.jobs.retention import apply_bronze_retention
from ebbwatch.operators.events import to_archive
from ebbwatch.operators.weekly import calendar_features
from ebbwatch.plans import archive
from ebbwatch.plans.dashboard_sql import PANEL_ENTRIES
from ebbwatch.plans.inputs import Inputs
from ebbwatch.schemas import FORK, PUSH, STAR, TRACKED_TYPES
from ebbwatch.sources.database import in_process_database
from ebbwatch.sources.tables import (
    bronze_table,
    raw_table,
    weekly_parquet_table,
    weekly_table,
)
from tests.building import utc_datetime, event, make_df, make_watchlist
from tests.comparing import assert_matches_sql, collect_dicts, collect_rows


@pytest.fixture
def bronze(spark, tmp_path):
    return bronze_table(spark, str(tmp_path / "bronze"))


@pytest.fixture
def weekly(spark, tmp_path):
    return weekly_parquet_table(spark, str(tmp_path / "weekly"))


def make_lines_df(*lines):
    return make_df("line string", [(line,) for line in lines])


def test_to_archive_parses_dump_hour_from_file_name(spark):
    line = event(1, repo={"id": 7, "name": "acme/api"})
    file_names = ["2025-03-04-7.json.gz", "2025-03-04-23.json", "unnamed.json"]
    archive_df = to_archive(
        make_df("file_name string, line string", [(name, line) for name in file_names])
    )
    assert archive_df.dtypes == make_df(schemas.ARCHIVE_EVENTS_SCHEMA, []).dtypes
    expected_hours = [
        None,
        utc_datetime("2025-03-04 07:00"),
        utc_datetime("2025-03-04 23:00"),
    ]
    assert collect_rows(archive_df, "repo.id", "dump_hour") == [
        (7, hour) for hour in expected_hours
    ]


def test_backfill_is_idempotent(spark, tmp_path):
    raw = raw_table(spark, str(tmp_path / "raw"))
    lines_df = make_lines_df(
        event(1, STAR), event(1, FORK), event(2, time=None), event(3, time="junk")
    )
    assert [
        backfill_raw_table(lines_df, make_watchlist("acme/api"), raw) for _ in range(2)
    ] == [2, 0]
    assert collect_rows(raw.read(), "id", "event_type") == [(1, FORK), (2, PUSH)]


def test_retention_empties_expired_load_without_rewriting_others(spark, bronze):
    for day in (1, 2):
        row = ("acme/api", PUSH, None, date(2025, 1, day), None, None, day)
        bronze.add(make_df(schemas.BRONZE_SCHEMA, [row]), f"day-{day}")
    [retained_file] = [file for file in bronze.read().inputFiles() if "day-2" in file]
    apply_bronze_retention(spark, bronze.folder.path, date(2025, 3, 3))
    assert (
        collect_rows(bronze.read(), "id") == [(2,)]
        and retained_file in bronze.read().inputFiles()
    )


@pytest.mark.parametrize("capture", ["sample_dir", "odd_dir", "empty_dir"])
def test_dashboard_from_database_matches_reference_sql(spark, request, capture, caplog):
    data_dir = request.getfixturevalue(capture)
    database = in_process_database(spark)
    weekly = weekly_table(spark, "db:weeks", database)
    raw = raw_table(spark, "db:events", database)
    weekly.replace(Inputs(spark, data_dir).weekly())
    raw.replace(Inputs(spark, data_dir).read("stored_events"))
    assert_matches_sql(refresh_dashboard(weekly, raw), data_dir, PANEL_ENTRIES)
    assert "unavailable" not in caplog.text


def without_nulls(record):
    return {name: value for name, value in record.items() if value is not None}


def to_canonical_json(record):
    nested = {
        name: without_nulls(record[name])
        for name in ("repo", "actor")
        if record.get(name)
    }
    return json.dumps(without_nulls(record | nested), sort_keys=True)


@pytest.mark.parametrize("capture", ["sample_dir", "odd_dir", "empty_dir"])
def test_replayed_messages_decode_to_archived_rows(spark, request, capture):
    data_dir = request.getfixturevalue(capture)
    inputs = Inputs(spark, data_dir)
    watched_repos = {name for (name,) in collect_rows(inputs.watchlist.names())}
    expected = []
    for row in collect_dicts(inputs.read("archive_events").drop("dump_hour")):
        if (
            row["type"] in TRACKED_TYPES
            and (row["repo"] or {}).get("name") in watched_repos
        ):
            try:
                payload = json.loads(row["payload"] or "")
            except ValueError:
                payload = None
            expected.append(to_canonical_json(row | {"payload": payload}))

    messages = collect_dicts(archive.archive_to_topic(spark, data_dir))
    assert sorted(
        to_canonical_json(json.loads(row["value"])) for row in messages
    ) == sorted(expected)
    for row in messages:
        value = row.pop("value")
        decoded = json.loads(value)
        assert "\n" not in value
        assert row == {
            "id": decoded.get("id"),
            "event_type": decoded["type"],
            "repo_name": decoded["repo"]["name"],
            "actor_login": decoded.get("actor", {}).get("login"),
            "created_at": decoded.get("created_at"),
        }

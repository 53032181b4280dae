"""Test data builders. All repos, people and events are synthetic."""

import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.operators.watchlist import Watchlist
from ebbwatch.schemas import MESSAGES_SCHEMA, PUSH
from ebbwatch.sources.capture import SCHEMAS
from ebbwatch.sources.topics import Topic

FLAT_EVENTS_SCHEMA = "repo_name string, type string, event_ts timestamp, id bigint"


def utc_datetime(text: str) -> datetime:
    """Parse an ISO 8601 string that is assumed to be in UTC."""
    return datetime.fromisoformat(text)


def make_df(schema: str, rows: Sequence[tuple]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def make_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_watchlist(*lines: str) -> Watchlist:
    return Watchlist(make_df("line string", [(line,) for line in lines]))


def event(
    event_id, kind=PUSH, repo_name="acme/api", time="2025-03-10T12:00:00Z", **more
) -> str:
    """Build one event as a JSON string. ``more`` adds or overrides fields."""
    fields = {
        "id": event_id,
        "type": kind,
        "repo": {"name": repo_name},
        "created_at": time,
    }
    return json.dumps({**fields, **more}, ensure_ascii=False)


def make_page(poll_id: int, *elements: str, repo_name="acme/api", status=200) -> tuple:
    """Build one API response row."""
    fetched_at = utc_datetime("2025-03-17") + timedelta(minutes=poll_id)
    return (
        poll_id,
        poll_id // 10,
        repo_name,
        fetched_at,
        status,
        None,
        f"[{','.join(elements)}]",
    )


def publish_messages(
    topic: Topic, first_seq: int, arrived_at: str, *values: str | None
) -> None:
    """Publish messages as one file."""
    rows = [
        (first_seq + n, 0, utc_datetime(arrived_at), value)
        for n, value in enumerate(values)
    ]
    topic.publish(make_df(MESSAGES_SCHEMA, rows).coalesce(1), f"from-{first_seq}")


def write_capture(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write each capture table as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)

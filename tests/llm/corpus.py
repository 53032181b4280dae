"""Small corpora for tests. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import assert_same_rows, sort_rows, collect_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    "candidates count demand doc doc_key document fields first_row found items Key offset place "
    "range shard_no sort_key tiles words odd.name"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds share no word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfghklmnpaeiou", k=6)) for _ in range(num_words)
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(texts: Iterable[str | None]) -> DataFrame:
    return make_df(
        DOCUMENT_SCHEMA, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and very long texts, and duplicate ids and rows."""
    return [
        (900, None, "web"),
        (901, "", None),
        (902, " \t\r\n\x0b\x0c", "web"),
        (903, "Één\xa0woord slechts \U0001f600\x00", "news"),
        (904, generate_text(904, 60_000), "web"),
        (None, generate_text(905, 70), None),
        (906, generate_text(906, 70), "news"),
        (906, generate_text(907, 70), "news"),
        (-8, generate_text(908, 70), "web"),
        (-8, generate_text(908, 70), "web"),
    ]


def with_passthrough_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return docs.withColumns(
        {name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *extra_columns)}
    )


def assert_passthrough_columns_preserved(
    result: Sequence[dict], *extra_columns: str
) -> None:
    assert result
    assert {
        row[name] for row in result for name in (*INTERNAL_COLUMN_NAMES, *extra_columns)
    } == {"mine"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_agrees_with_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` matches the DuckDB result on the columns that ``sql`` returns."""
    connection = duckdb.connect()
    for table in ("documents", "conversations"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(sql)
    assert_same_rows(
        collect_rows(df, *expected.columns), sort_rows(expected.fetchall())
    )

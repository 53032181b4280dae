import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ebbwatch.operators import ordering
from tests.building import make_df
from tests.comparing import sort_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "team string, score int, serial bigint"


@pytest.fixture(scope="module")
def entries():
    """Return rows with a hot key spanning most partitions, many tied scores and skewed serials."""
    rng = random.Random(5)
    teams = ["hot"] * 30 + ["a", "b", "m", "y", "z"]
    return [(rng.choice(teams), rng.randint(0, 2), (n - 200) ** 7) for n in range(400)]


def group_by_team(rows, sort_key):
    sorted_rows = sorted(rows, key=lambda row: (row[0], sort_key(row)))
    return [
        list(team_rows) for _, team_rows in groupby(sorted_rows, key=lambda row: row[0])
    ]


def test_row_numbers_are_consecutive_across_partitions(entries):
    expected = [
        (*row, row_number, len(team_rows))
        for team_rows in group_by_team(entries, lambda row: (-row[1], row[2]))
        for row_number, row in enumerate(team_rows, start=1)
    ]
    numbered_df = ordering.with_row_number(
        make_df(SCHEMA, entries), ["team"], [F.desc("score"), "serial"]
    )
    assert collect_rows(
        numbered_df, "team", "score", "serial", "place", "group_size"
    ) == sort_rows(expected)


def test_previous_row_is_found_across_partitions(entries):
    expected = [
        (row[2], *previous_row[1:])
        for team_rows in group_by_team(entries, lambda row: row[2])
        for previous_row, row in zip([(None, None, None), *team_rows], team_rows)
    ]
    lagged_df = ordering.with_previous_row(make_df(SCHEMA, entries), "team", "serial")
    actual_df = lagged_df.select(
        "serial", "previous.score", F.col("previous.serial").alias("earlier")
    )
    assert collect_rows(actual_df) == sort_rows(expected)


def test_first_per_key_returns_entire_row_including_nulls():
    rows = [("a", None, 1), ("a", 5, 2), (None, 7, 4), (None, 8, 3)]
    first_rows_df = ordering.first_per_key(make_df(SCHEMA, rows), "team", ["serial"])
    assert collect_rows(first_rows_df) == [(None, 8, 3), ("a", None, 1)]

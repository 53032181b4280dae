"""Refresh the dashboard's panels from the stored tables."""

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators.rankings import (
    FEED_ROWS,
    WEEK_ROWS,
    latest_events,
    latest_weeks,
    top_repos,
)
from ebbwatch.sources.scratch import materialize, empty_dataframe
from ebbwatch.sources.tables import Table

log = logging.getLogger(__name__)

PANELS_SCHEMA = (
    "panel string, row_no int, repo_name string, ts timestamp, activity_score bigint, "
    "id bigint, event_type string"
)


def refresh_dashboard(weekly_table: Table, raw_table: Table) -> DataFrame:
    """Return the rows for the 'weeks', 'top' and 'live' panels from the current table contents.

    'top' aggregates only the rows in 'weeks', so it reflects recent rather than all-time activity.
    If a table cannot be read, its panels are skipped with a warning.
    """
    recent_weeks = _try_materialize(
        "weekly",
        lambda: latest_weeks(weekly_table.read_newest("week_start", WEEK_ROWS)),
    )
    feed = _try_materialize(
        "raw-event",
        lambda: latest_events(raw_table.read_newest("created_at", FEED_ROWS)),
    )
    panels = {}
    if recent_weeks is not None:
        panels["weeks"] = recent_weeks.withColumnRenamed("week_start", "ts")
        panels["top"] = top_repos(recent_weeks)
    if feed is not None:
        panels["live"] = feed.withColumnRenamed("created_at", "ts")
    result = empty_dataframe(weekly_table.spark, PANELS_SCHEMA)
    for name, panel in panels.items():
        tagged_panel = panel.withColumn("panel", F.lit(name))
        result = result.unionByName(tagged_panel, allowMissingColumns=True)
    return result


def _try_materialize(
    table_name: str, query: Callable[[], DataFrame]
) -> DataFrame | None:
    """Run the query eagerly so corrupt files fail here, not in the caller. Return None on failure."""
    try:
        return materialize(query())
    except (PySparkException, Py4JJavaError) as error:
        log.warning("the %s table is unavailable: %s", table_name, error)
        return None

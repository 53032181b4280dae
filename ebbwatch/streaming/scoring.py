"""Incrementally update each repo's abandonment risk for the current week.

Each repo's row stores all feature inputs as aggregates that new events can be merged into:
its first week, this week's counts, and its pushes and stars over the baseline weeks.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.functions.times import WEEK, get_week_start, periods_between
from ebbwatch.operators.events import filter_countable, from_raw
from ebbwatch.operators.watchlist import Watchlist
from ebbwatch.operators.weekly import counts_with_live, weekly_counts, with_scores
from ebbwatch.risk.model import RiskModel
from ebbwatch.schemas import BASELINE_COLUMN, BASELINE_WEEKS, COUNTS, WEEKLY_SCHEMA
from ebbwatch.sources.journal import Journal
from ebbwatch.sources.parquet import KeyedTable
from ebbwatch.sources.topics import Topic
from ebbwatch.streaming.runner import AVAILABLE_NOW, Pace
from ebbwatch.streaming.views import Step, start_view

_HISTORY = Journal("history", "id bigint")
_PRIOR_COUNT_COLUMNS = {name: f"earlier_{name}" for name in BASELINE_COLUMN}


def live_scores_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of per-repo features, risk scores and flags for the current week."""
    prior_counts_ddl = ", ".join(
        f"{name} bigint" for name in _PRIOR_COUNT_COLUMNS.values()
    )
    schema = f"{WEEKLY_SCHEMA}, risk double, flagged boolean, first_week timestamp, {prior_counts_ddl}"
    return KeyedTable(spark, path, schema, ["repo_name"])


def start_risk_scoring(
    topic: Topic,
    watchlist: Watchlist,
    archived_events: DataFrame,
    raw_events: DataFrame,
    model_path: str,
    current_week: datetime,
    table: KeyedTable,
    checkpoint: str,
    trigger: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Score every repo in the flat archive and raw table, then update scores as events arrive.

    Events from later weeks are ignored. A table covers one week; use a new table for the next.
    """
    week = get_week_start(current_week)
    model = RiskModel.load(table.spark, model_path)
    if table.revisions.current().number == 0:
        with table.revisions.next() as revision:
            revision.notes["week"] = week.isoformat()
            live_events = from_raw(raw_events)
            counted_events = filter_countable(
                archived_events.select(live_events.columns).union(live_events),
                watchlist,
            )
            _HISTORY.record(revision, counted_events.select("id").distinct())
            counts = counts_with_live(archived_events, raw_events, watchlist)
            table.rewrite(
                revision,
                _score_aggregates(_partial_aggregates(counts, week), week, model),
            )
    if (table_week := table.revisions.current().notes["week"]) != week.isoformat():
        raise ValueError(
            f"{table.folder.path} holds the scores of the week of {table_week}"
        )

    def update(step: Step) -> None:
        increments = _partial_aggregates(
            weekly_counts(filter_countable(from_raw(step.new_events), watchlist)), week
        )
        existing_rows = table.lookup(step.revision, increments.select("repo_name"))
        aggregates = increments.unionByName(existing_rows.select(increments.columns))
        table.upsert(step.revision, _score_aggregates(aggregates, week, model))

    return start_view(topic, table, update, checkpoint, trigger, counted=_HISTORY)


def _partial_aggregates(counts: DataFrame, week: datetime) -> DataFrame:
    """Convert weekly counts up to and including ``week`` into partial aggregates for each repo."""
    week_start = F.col("week_start")
    in_baseline = (week_start >= week - timedelta(weeks=BASELINE_WEEKS)) & (
        week_start < week
    )
    return counts.filter(week_start <= week).select(
        "repo_name",
        week_start.alias("first_week"),
        *[
            F.when(week_start == week, F.col(name)).otherwise(0).alias(name)
            for name in COUNTS
        ],
        *[
            F.when(in_baseline, F.col(name))
            .otherwise(0)
            .alias(_PRIOR_COUNT_COLUMNS[name])
            for name in _PRIOR_COUNT_COLUMNS
        ],
    )


def _score_aggregates(
    aggregates: DataFrame, week: datetime, model: RiskModel
) -> DataFrame:
    """Merge each repo's partial aggregates, derive its calendar features for the week and score it."""
    repo_totals = aggregates.groupBy("repo_name").agg(
        F.min("first_week").alias("first_week"),
        *[
            F.sum(name).alias(name)
            for name in (*COUNTS, *_PRIOR_COUNT_COLUMNS.values())
        ],
    )
    history_weeks = periods_between("first_week", F.lit(week), WEEK)
    baseline_weeks = F.least(history_weeks, F.lit(BASELINE_WEEKS))
    averages = {
        average_col: F.try_divide(_PRIOR_COUNT_COLUMNS[count_col], baseline_weeks)
        for count_col, average_col in BASELINE_COLUMN.items()
    }
    return model.score(
        with_scores(repo_totals.withColumns({"week_start": F.lit(week), **averages}))
    )

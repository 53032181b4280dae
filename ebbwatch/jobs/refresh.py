"""Incremental weekly refresh: ingest new dumps, apply retention, score and compare alerts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.times import as_utc, get_week_start
from ebbwatch.jobs.merge_dumps import merge_dumps
from ebbwatch.jobs.modelling import ScoresTable
from ebbwatch.jobs.retention import RETENTION_DAYS, apply_bronze_retention
from ebbwatch.operators.events import filter_dated
from ebbwatch.operators.watchlist import Watchlist
from ebbwatch.operators.weekly import calendar_features
from ebbwatch.risk.model import RiskModel
from ebbwatch.risk.scores import alert_changes, score_history
from ebbwatch.sources.files import read_dump_lines
from ebbwatch.sources.parquet import ParquetTable
from ebbwatch.sources.tables import bronze_table, weekly_parquet_table

ALERT_CHANGES_SCHEMA = (
    "repo_name string, activity_score bigint, momentum_delta double, previous_risk double, "
    "risk double, alert string"
)


@dataclass(frozen=True)
class StatePaths:
    """Storage paths used by the weekly refresh."""

    bronze: str
    weekly: str
    model: str
    scores: str
    alerts: str


def refresh_week(
    spark: SparkSession,
    as_of: datetime,
    dump_paths: str | Sequence[str],
    watchlist: Watchlist,
    state: StatePaths,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Ingest the dumps and score the last complete week before ``as_of`` with the saved model.

    Bronze retains ``retention_days`` of events, while the weekly table retains its full history.
    The model and its threshold are not modified. Rerunning on the same dumps is idempotent.
    Returns the week's stored alerts with each repo's current weekly and dated bronze row counts.
    """
    model = RiskModel.load(spark, state.model)
    lines = read_dump_lines(spark, dump_paths)
    bronze = bronze_table(spark, state.bronze)
    weekly = weekly_parquet_table(spark, state.weekly)
    merge_dumps(lines, watchlist, bronze.read(), weekly, add_to=bronze)
    apply_bronze_retention(spark, state.bronze, as_utc(as_of).date(), retention_days)

    week = get_week_start(as_of) - timedelta(weeks=1)
    scores = ScoresTable(spark, state.scores)
    features = calendar_features(weekly.read(), F.lit(week)).filter(
        F.col("week_start") == week
    )
    _write_week_scores(scores, score_history(model, features), week)
    alerts = ParquetTable(
        spark, f"{state.alerts.rstrip('/')}/week={week.date()}", ALERT_CHANGES_SCHEMA
    )
    alerts.replace(alert_changes(scores.read(), week, model.threshold))

    report = alerts.read()
    count_sources = {
        "weekly_rows": weekly.read(),
        "bronze_rows": filter_dated(bronze.read()),
    }
    columns = ["repo_name", *count_sources, *report.columns[1:]]
    for name, df in count_sources.items():
        counts = df.groupBy("repo_name").agg(F.count("*").alias(name))
        report = report.join(counts, "repo_name", "left").fillna({name: 0})
    return report.select(columns)


def _write_week_scores(
    scores: ScoresTable, week_scores: DataFrame, week: datetime
) -> None:
    """Write one week's scores and clear ``is_latest`` on earlier weeks, preserving their scores."""
    scores.create_if_missing()
    existing = scores.read()
    is_latest = existing.filter(F.col("week_start") > week).isEmpty()
    superseded = existing.filter(F.col("is_latest") & (F.col("week_start") < week))
    scores.replace_partitions(
        week_scores.withColumn("is_latest", F.lit(is_latest)).unionByName(
            superseded.withColumn("is_latest", F.lit(False))
        )
    )

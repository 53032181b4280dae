"""Weekly alerting job: retrain on the full history, then flag repos that are currently at risk."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.times import get_week_start
from ebbwatch.operators.watchlist import Watchlist
from ebbwatch.operators.weekly import calendar_features, counts_with_live
from ebbwatch.risk.labels import with_labels
from ebbwatch.risk.model import retrain
from ebbwatch.schemas import WEEK_KEY
from ebbwatch.sources.parquet import ParquetTable
from ebbwatch.sources.scratch import materialize

log = logging.getLogger(__name__)

ALERTS_SCHEMA = (
    "repo_name string, week_start timestamp, activity_score bigint, momentum_delta double, "
    "risk double, flagged boolean"
)


def generate_alerts(
    archive_events: DataFrame,
    raw_events: DataFrame,
    watchlist: Watchlist,
    as_of: datetime,
    model_path: str,
    alerts_path: str,
    threshold: float | None = None,
) -> DataFrame:
    """Train on archive and live events, and score every repo for the last week before ``as_of``.

    Only complete weeks are used. Scores are partitioned by week under ``alerts_path``, so a rerun
    overwrites only that week's partition. Returns the rows in that partition.

    If a model exists at ``model_path``, its hyperparameters are reused, as is its threshold unless
    one is given. ``archive_events`` holds flattened events from bronze or the unfiltered archive.
    """
    spark = archive_events.sparkSession
    scoring_week = get_week_start(as_of) - timedelta(weeks=1)
    counts = counts_with_live(archive_events, raw_events, watchlist)
    labelled_weeks = materialize(
        with_labels(calendar_features(counts, F.lit(scoring_week)))
    )
    model = retrain(labelled_weeks, model_path, threshold)
    scored = model.score(labelled_weeks.filter(F.col("week_start") == scoring_week))
    partition = ParquetTable(
        spark, f"{alerts_path.rstrip('/')}/week={scoring_week.date()}", ALERTS_SCHEMA
    )
    repo_count = partition.replace(
        scored.select(*WEEK_KEY, "activity_score", "momentum_delta", "risk", "flagged")
    )
    log.info("week of %s: %d repos scored", scoring_week.date(), repo_count)
    return partition.read()

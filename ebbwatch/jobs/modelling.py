"""Train, evaluate and apply the risk model. ``labelled_weeks`` holds labelled calendar features."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.times import utc_date
from ebbwatch.risk import metrics, validation
from ebbwatch.risk.labels import TRAINING_SCHEMA, with_labels
from ebbwatch.risk.model import ModelSettings, RiskModel, load_tuning, train
from ebbwatch.risk.scores import SCORE_HISTORY_SCHEMA, score_history
from ebbwatch.sources.parquet import ParquetTable
from ebbwatch.sources.scratch import materialize_with_metric

log = logging.getLogger(__name__)

MIN_PRECISION = 0.5


class ScoresTable(ParquetTable):
    """Risk score and rank for each repo and scored week, partitioned by week."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SCORE_HISTORY_SCHEMA, partition_by=["week"])

    def read(self) -> DataFrame:
        return super().read().drop("week")

    def _write(self, df: DataFrame, mode: str, **options: str) -> int:
        return super()._write(
            df.withColumn("week", utc_date("week_start")), mode, **options
        )


def write_training_table(features: DataFrame, path: str) -> DataFrame:
    """Label and write the calendar features, and return the stored table."""
    table = ParquetTable(features.sparkSession, path, TRAINING_SCHEMA)
    log.info("training table: %d rows written", table.replace(with_labels(features)))
    return table.read()


def write_scores(features: DataFrame, model_path: str, path: str) -> DataFrame:
    """Write each repo's weekly risk scores using a saved model, and return the stored table."""
    spark = features.sparkSession
    table = ScoresTable(spark, path)
    row_count = table.replace(
        score_history(RiskModel.load(spark, model_path), features)
    )
    log.info("scores: %d rows written", row_count)
    return table.read()


def validate_on_latest_weeks(labelled_weeks: DataFrame) -> DataFrame:
    """Score the held-out weeks and log the evaluation metrics."""
    _, scored = validation.holdout(labelled_weeks)
    log.info("held-out weeks: %s", metrics.overall_metrics(scored))
    return scored


def cross_validate_by_repo(
    labelled_weeks: DataFrame, num_folds: int = validation.FOLDS
) -> DataFrame:
    """Cross-validate with folds grouped by repo and log each metric's mean across folds."""
    means_expr = F.struct(*[F.avg(name).alias(name) for name in metrics.METRICS])
    fold_metrics, means = materialize_with_metric(
        validation.cross_validate(labelled_weeks, num_folds), means_expr
    )
    log.info("mean over the folds: %s", means.asDict())
    return fold_metrics


def choose_threshold(
    labelled_weeks: DataFrame, model_path: str, min_precision: float = MIN_PRECISION
) -> DataFrame:
    """Evaluate thresholds on the held-out weeks and save the model with the selected one.

    Reuses the hyperparameters of any existing saved model. If no threshold reaches
    ``min_precision``, the model is saved with the default threshold.
    """
    settings, _ = load_tuning(labelled_weeks.sparkSession, model_path)
    model, scored = validation.holdout(labelled_weeks, settings=settings)
    chosen_expr = F.max(F.when(F.col("chosen"), F.col("threshold_pct")))
    results, threshold_pct = materialize_with_metric(
        metrics.threshold_table(scored, min_precision), chosen_expr
    )
    if threshold_pct is None:
        log.warning("no threshold reaches a precision of %s", min_precision)
    else:
        model = replace(model, threshold=threshold_pct / 100)
    model.save(labelled_weeks.sparkSession, model_path)
    log.info("model saved with threshold %s", model.threshold)
    return results


def tune_hyperparameters(
    labelled_weeks: DataFrame,
    model_path: str,
    candidates: Sequence[ModelSettings] = validation.CANDIDATE_SETTINGS,
) -> DataFrame:
    """Compare candidate settings, then train the best model on all labelled weeks and save it."""
    best_expr = F.max(F.when(F.col("best"), F.col("setting_no")))
    results, setting_no = materialize_with_metric(
        validation.compare_settings(labelled_weeks, candidates), best_expr
    )
    best_settings = candidates[setting_no - 1]
    train(labelled_weeks, best_settings).save(labelled_weeks.sparkSession, model_path)
    log.info("model saved with %s", best_settings)
    return results

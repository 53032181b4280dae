"""Queries that label data and train, evaluate and apply the abandonment risk model."""

from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs import modelling
from ebbwatch.jobs.alerts import generate_alerts
from ebbwatch.jobs.rebuild import write_bronze, write_features
from ebbwatch.jobs.refresh import StatePaths, refresh_week
from ebbwatch.plans.inputs import AS_OF, Inputs
from ebbwatch.risk import drift, forecast, metrics, scores, validation
from ebbwatch.risk.labels import filter_labelled, with_labels
from ebbwatch.risk.model import DEFAULT_THRESHOLD, RiskModel, retrain, train
from ebbwatch.schemas import WEEK_KEY
from ebbwatch.sources.tables import bronze_table, weekly_parquet_table
from ebbwatch.streaming.scoring import live_scores_table, start_risk_scoring

_LABEL_AND_RISK = (*WEEK_KEY, "label", "risk", "flagged")


def abandonment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table, and return whether each repo-week was followed by inactivity."""
    weeks = _write_training_table(Inputs(spark, data_dir))
    return weeks.select(*WEEK_KEY, "activity_score", "future_activity", "label")


def decline_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well three baseline alert rules predict abandonment."""
    return metrics.decline_rule_metrics(_load_weeks_with_labels(spark, data_dir))


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the model, and return its risk scores for the training rows."""
    weeks, model_path = _train_and_save(Inputs(spark, data_dir))
    return (
        RiskModel.load(spark, model_path)
        .score(filter_labelled(weeks))
        .select(*_LABEL_AND_RISK)
    )


def score_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the saved model's risk score and rank for every repo-week."""
    inputs = Inputs(spark, data_dir)
    weeks, model_path = _train_and_save(inputs)
    return modelling.write_scores(weeks, model_path, inputs.scratch / "scores")


def risk_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's features by importance."""
    return scores.feature_ranking(
        spark, train(_load_weeks_with_labels(spark, data_dir))
    )


def risk_alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity drops that raised the risk of each repo flagged in the latest week."""
    weeks = _write_training_table(Inputs(spark, data_dir))
    return scores.alert_reasons(train(weeks), weeks)


def risk_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk scores for the last four labelled weeks, held out from training."""
    return modelling.validate_on_latest_weeks(
        _load_weeks_with_labels(spark, data_dir)
    ).select(*_LABEL_AND_RISK)


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted risk with the observed abandonment rate on the holdout set."""
    _, scored = validation.holdout(_load_weeks_with_labels(spark, data_dir))
    return metrics.calibration(scored)


def risk_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold metrics from five-fold cross-validation grouped by repo."""
    return modelling.cross_validate_by_repo(_load_weeks_with_labels(spark, data_dir))


def risk_backtest(
    spark: SparkSession, data_dir: str, test_weeks: int = validation.TEST_WEEKS
) -> DataFrame:
    """Backtest weekly retraining and alerting on the last ``test_weeks`` labelled weeks."""
    return validation.backtest(_load_weeks_with_labels(spark, data_dir), test_weeks)


def risk_threshold_choice(
    spark: SparkSession, data_dir: str, min_precision: float = modelling.MIN_PRECISION
) -> DataFrame:
    """Return precision and recall per alert threshold, and save the chosen one with the model."""
    inputs = Inputs(spark, data_dir)
    weeks = with_labels(inputs.calendar())
    return modelling.choose_threshold(weeks, inputs.scratch / "model", min_precision)


def risk_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated F1 per hyperparameter set; refit the best on all rows and save it."""
    inputs = Inputs(spark, data_dir)
    return modelling.tune_hyperparameters(
        _write_training_table(inputs), inputs.scratch / "model"
    )


def risk_alert_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Train on archive and live events, and flag the repos at risk in the last complete week."""
    inputs = Inputs(spark, data_dir)
    return generate_alerts(
        inputs.tracked_events(),
        inputs.read("stored_events"),
        inputs.watchlist,
        as_of,
        inputs.scratch / "model",
        inputs.scratch / "alerts",
        threshold,
    )


def weekly_refresh_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, threshold: float = 0.4
) -> DataFrame:
    """Seed the layers, model and scores from the archive; run a weekly refresh on new dumps."""
    inputs = Inputs(spark, data_dir)
    state_paths = StatePaths(
        *(inputs.scratch / field.name for field in fields(StatePaths))
    )
    write_bronze(inputs.bronze(), bronze_table(spark, state_paths.bronze))
    write_features(inputs.counts(), weekly_parquet_table(spark, state_paths.weekly))
    weeks = _write_training_table(inputs)
    retrain(weeks, state_paths.model, threshold)
    modelling.write_scores(weeks, state_paths.model, state_paths.scores)
    return refresh_week(
        spark, as_of, inputs.replay_dumps(), inputs.watchlist, state_paths
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from the training data in each of the last four weeks."""
    return drift.feature_drift(Inputs(spark, data_dir).calendar())


def stream_risk_scoring(
    spark: SparkSession, data_dir: str, running_week: datetime = AS_OF
) -> DataFrame:
    """Update each repo's current-week risk score from the topic stream, and return the scores."""
    inputs = Inputs(spark, data_dir)
    _, model_path = _train_and_save(inputs)
    table = live_scores_table(spark, inputs.scratch / "scores")
    start_risk_scoring(
        inputs.replay_topic(),
        inputs.watchlist,
        inputs.tracked_events(),
        inputs.read("stored_events"),
        model_path,
        running_week,
        table,
        inputs.scratch / "checkpoint",
        inputs.pace(),
    ).awaitTermination()
    return table.read().select(
        "repo_name", "push_count", "activity_score", "momentum_delta", "risk", "flagged"
    )


def activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample forecasts and actual activity for the last four weeks."""
    calendar = Inputs(spark, data_dir).calendar()
    return forecast.forecast_activity(calendar, held_out=forecast.HORIZON)


def _load_weeks_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_labels(Inputs(spark, data_dir).calendar())


def _write_training_table(inputs: Inputs) -> DataFrame:
    return modelling.write_training_table(
        inputs.calendar(), inputs.scratch / "training"
    )


def _train_and_save(inputs: Inputs) -> tuple[DataFrame, str]:
    weeks = _write_training_table(inputs)
    model_path = inputs.scratch / "model"
    train(weeks).save(inputs.spark, model_path)
    return weeks, model_path

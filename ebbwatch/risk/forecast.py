"""Forecasts of each repo's weekly activity score.

A forecast is the repo's mean over the last month plus a predicted residual. A single linear model
for all repos predicts the residual from the trailing week, month and quarter means, with separate
coefficients for each horizon step. A small ridge penalty keeps the residual at zero for steps with
no training examples. The variance of counts is proportional to their mean, so rows are weighted by
the inverse of their activity level to keep a few highly active repos from dominating the fit.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.functions.times import WEEK, add_seconds
from ebbwatch.operators.weekly import repo_history_window
from ebbwatch.sources.scratch import materialize

HORIZON = 4
_MIN_HISTORY_WEEKS = 4
_RIDGE_PENALTY = 1.0

# Window length in weeks for each trailing-mean feature.
_LEVEL_WINDOW_WEEKS = {"last_week": 1, "last_month": 4, "last_quarter": 13}


def forecast_activity(
    weekly_df: DataFrame, horizon: int = HORIZON, held_out: int = 0
) -> DataFrame:
    """Forecast ``horizon`` weeks for each repo with at least a month of gap-filled history.

    The last ``held_out`` weeks are excluded from training, and the forecast starts at the first
    of them. ``actual`` is the week's observed score, or null for future weeks.
    """
    score = F.col("activity_score")
    window = repo_history_window()
    trailing_means = [
        F.avg(score).over(window.rowsBetween(1 - num_weeks, 0)).alias(name)
        for name, num_weeks in _LEVEL_WINDOW_WEEKS.items()
    ]
    features_df = weekly_df.select(
        "repo_name",
        "week_start",
        *trailing_means,
        F.array(*[F.lead(score, n + 1).over(window) for n in range(horizon)]).alias(
            "outcomes"
        ),
        F.row_number().over(window).alias("weeks_known"),
        F.count("*").over(Window.partitionBy("repo_name")).alias("all_weeks"),
    )
    weeks_left = F.col("all_weeks") - held_out - F.col("weeks_known")
    origins_df = features_df.filter(
        (F.col("weeks_known") >= _MIN_HISTORY_WEEKS) & (weeks_left >= 0)
    )
    examples_df = (
        materialize(origins_df)
        .select("*", F.posexplode("outcomes").alias("weeks_ahead", "actual"))
        .withColumn("weeks_ahead", F.col("weeks_ahead") + 1)
        .withColumn("features", _levels_by_weeks_ahead(horizon))
    )
    observed_df = examples_df.filter(F.col("weeks_ahead") <= weeks_left).select(
        "features",
        (F.col("actual") - F.col("last_month")).alias("label"),
        (1 / (1 + F.col("last_quarter"))).alias("weight"),
    )
    train_df = observed_df.union(
        _ridge_penalty_rows(weekly_df.sparkSession, horizon * len(_LEVEL_WINDOW_WEEKS))
    )
    model = LinearRegression(weightCol="weight", fitIntercept=False).fit(train_df)
    predictions_df = model.transform(examples_df.filter(weeks_left == 0))
    forecast = F.greatest(F.col("last_month") + F.col("prediction"), F.lit(0.0))
    return predictions_df.select(
        "repo_name",
        add_seconds("week_start", F.col("weeks_ahead") * WEEK).alias("week_start"),
        "weeks_ahead",
        "actual",
        F.round(forecast, 4).alias("forecast"),
    )


def _ridge_penalty_rows(spark: SparkSession, num_features: int) -> DataFrame:
    """Encode a ridge penalty as one synthetic row per feature, so training data is never empty."""
    one_hot = F.array(*[(F.col("id") == i).cast("double") for i in range(num_features)])
    index_df = spark.range(num_features, numPartitions=1)
    return index_df.select(array_to_vector(one_hot), F.lit(0.0), F.lit(_RIDGE_PENALTY))


def _levels_by_weeks_ahead(horizon: int) -> Column:
    """Build a vector of trailing means per horizon step, zeroed except for the row's own step."""
    values = [
        F.when(F.col("weeks_ahead") == step, F.col(name)).otherwise(0.0)
        for step in range(1, horizon + 1)
        for name in _LEVEL_WINDOW_WEEKS
    ]
    return array_to_vector(F.array(*values))

"""Per-repo activity decline metrics. All functions expect gap-filled weekly features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.times import WEEK, periods_between, add_seconds
from ebbwatch.operators.weekly import repo_history_window
from ebbwatch.schemas import BASELINE_WEEKS, SILENT_WEEKS, WEEK_KEY


def silent_streaks(weekly_features: DataFrame) -> DataFrame:
    """Return each streak of zero-score weeks and whether activity resumed (``revived``)."""
    is_active = F.col("activity_score") > 0
    weeks = weekly_features.withColumns(
        {
            "active_weeks_so_far": F.count_if(is_active).over(repo_history_window()),
            "has_next": F.lead("week_start").over(repo_history_window()).isNotNull(),
        }
    )
    return (
        weeks.filter(~is_active)
        .groupBy("repo_name", "active_weeks_so_far")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.count("*").alias("weeks"),
            F.bool_and("has_next").alias("revived"),
        )
        .drop("active_weeks_so_far")
    )


def baseline_deviation(
    weekly_features: DataFrame, lookback: int = BASELINE_WEEKS
) -> DataFrame:
    """Compute each week's activity ``z_score`` against the preceding ``lookback`` weeks.

    Weeks without a full baseline are dropped. ``z_score`` is null for a zero-variance baseline.
    """
    score = F.col("activity_score")
    baseline_window = repo_history_window().rowsBetween(-lookback, -1)
    baselines = weekly_features.select(
        *WEEK_KEY,
        score,
        F.avg(score).over(baseline_window).alias("baseline_mean"),
        F.stddev_samp(score).over(baseline_window).alias("baseline_stddev"),
        F.count("*").over(baseline_window).alias("earlier_weeks"),
    )
    return (
        baselines.filter(F.col("earlier_weeks") == lookback)
        .drop("earlier_weeks")
        .withColumn(
            "z_score", F.try_divide(score - F.col("baseline_mean"), "baseline_stddev")
        )
    )


def activity_trend(weekly_features: DataFrame) -> DataFrame:
    """Compute each repo's mean weekly score and least-squares ``slope`` in points per week."""
    week_number = F.floor(F.unix_seconds("week_start") / WEEK)
    return weekly_features.groupBy("repo_name").agg(
        F.count("*").alias("weeks"),
        F.avg("activity_score").alias("mean_score"),
        F.regr_slope("activity_score", week_number).alias("slope"),
    )


def warning_lead_time(
    weekly_features: DataFrame,
    min_silent_weeks: int = SILENT_WEEKS,
    lookback: int = BASELINE_WEEKS,
) -> DataFrame:
    """Compute the first warning's lead time for repos that were active and are now inactive.

    A warning is a week with negative momentum in the ``lookback`` weeks before inactivity began.
    """
    week = F.col("week_start")
    repo_window = Window.partitionBy("repo_name")
    last_active = F.max(F.when(F.col("activity_score") > 0, week)).over(repo_window)
    lead_weeks = periods_between(week, "silent_from", WEEK)
    is_warning = lead_weeks.between(1, lookback) & (F.col("momentum_delta") < 0)
    repos = (
        weekly_features.withColumn("silent_from", add_seconds(last_active, WEEK))
        .groupBy("repo_name", "silent_from")
        .agg(
            F.count_if(lead_weeks <= 0).alias("weeks_silent"),
            F.min(F.when(is_warning, week)).alias("first_warning"),
            F.max(F.when(is_warning, lead_weeks)).cast("int").alias("lead_weeks"),
        )
    )
    return repos.filter(F.col("weeks_silent") >= min_silent_weeks).drop("weeks_silent")

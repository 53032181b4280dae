"""Risk score reporting: ranked score history and alert explanations."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.operators.ordering import with_row_number
from ebbwatch.operators.weekly import with_scores
from ebbwatch.risk.model import RiskModel
from ebbwatch.schemas import BASELINE_COLUMN, FEATURES, WEEK_KEY
from ebbwatch.sources.scratch import materialize_with_metric

SCORE_HISTORY_SCHEMA = (
    "repo_name string, week_start timestamp, activity_score bigint, momentum_delta double, "
    "is_latest boolean, risk double, flagged boolean, risk_rank bigint"
)

# Display name for each count column in alert explanations.
_SIGNAL_DISPLAY_NAMES = {
    "push_count": "pushes",
    "pr_count": "pull requests",
    "issue_count": "issues",
    "comment_count": "comments",
    "create_count": "new branches and tags",
    "star_count": "stars",
    "fork_count": "forks",
}
_FALLBACK_REASON = "overall activity"


def score_history(model: RiskModel, weekly_df: DataFrame) -> DataFrame:
    """Score every repo in every week, and rank repos by risk within each week."""
    scored_df = model.score(weekly_df).select(
        *WEEK_KEY, "activity_score", "momentum_delta", "risk", "flagged"
    )
    week_epoch = F.unix_seconds("week_start")
    scored_df, last_week_epoch = materialize_with_metric(scored_df, F.max(week_epoch))
    return with_row_number(
        scored_df, ["week_start"], [F.desc("risk"), "repo_name"]
    ).select(
        *WEEK_KEY,
        "activity_score",
        "momentum_delta",
        (week_epoch == last_week_epoch).alias("is_latest"),
        "risk",
        "flagged",
        F.col("place").alias("risk_rank"),
    )


def alert_changes(history_df: DataFrame, week: datetime, threshold: float) -> DataFrame:
    """Return a week's scores with each repo's alert status: raised, ongoing, cleared or none."""
    previous_df = history_df.filter(
        F.col("week_start") == week - timedelta(weeks=1)
    ).select("repo_name", F.col("risk").alias("previous_risk"))
    is_flagged = F.col("risk") >= threshold
    was_flagged = F.col("previous_risk") >= threshold
    status = (
        F.when(is_flagged & was_flagged, "ongoing")
        .when(is_flagged, "raised")
        .when(was_flagged, "cleared")
    )
    scored_df = history_df.filter(F.col("week_start") == week).join(
        previous_df, "repo_name", "left"
    )
    return scored_df.select(
        "repo_name",
        "activity_score",
        "momentum_delta",
        "previous_risk",
        "risk",
        status.otherwise("none").alias("alert"),
    )


def feature_ranking(spark: SparkSession, model: RiskModel) -> DataFrame:
    """Rank the model's features by importance."""
    ranked = sorted(model.importances().items(), key=lambda item: (-item[1], item[0]))
    rows = [
        F.struct(
            F.lit(feature).alias("feature"),
            F.lit(importance).alias("importance"),
            F.lit(rank).alias("importance_rank"),
        )
        for rank, (feature, importance) in enumerate(ranked, start=1)
    ]
    return spark.tvf.inline(F.array(*rows))


def alert_reasons(
    model: RiskModel, weekly_df: DataFrame, min_risk_drop: float = 0.01
) -> DataFrame:
    """Explain why each repo is flagged in the latest week, ranking reasons by risk reduction.

    Each signal below the repo's baseline is reset to that baseline, one at a time, and the
    counterfactual is rescored. A signal is a reason if risk drops by at least ``min_risk_drop``.
    ``recent`` is the value that declined: the week's count or, if that is not below baseline, its
    trailing average, as indicated by ``period``. A repo with no qualifying signal gets one fallback
    row for overall activity, which reports a decline only if activity is below baseline.
    ``quiet_weeks`` is the length of the repo's current streak of weeks with activity score 0.
    """
    signal_cols = [*_SIGNAL_DISPLAY_NAMES, "activity_score"]
    flagged_df = model.score(_latest_week_with_baseline(weekly_df, signal_cols)).filter(
        "flagged"
    )
    signal_drops = [_signal_drop(name) for name in signal_cols]
    signals_df = flagged_df.withColumnRenamed("risk", "actual_risk").select(
        *WEEK_KEY,
        *FEATURES,
        "actual_risk",
        "quiet_weeks",
        F.inline(F.array(*signal_drops)),
    )
    is_fallback = F.col("signal") == _FALLBACK_REASON
    rank_window = Window.partitionBy("repo_name").orderBy(
        is_fallback, F.desc("risk_drop"), "signal"
    )
    return (
        model.score(
            _with_signal_at_baseline(
                signals_df.filter(is_fallback | F.col("recent").isNotNull())
            )
        )
        .withColumn("risk_drop", F.col("actual_risk") - F.col("risk"))
        .filter(is_fallback | (F.col("risk_drop") >= min_risk_drop))
        .withColumn("reason_rank", F.row_number().over(rank_window))
        .filter(~is_fallback | (F.col("reason_rank") == 1))
        .select(
            *WEEK_KEY,
            F.col("actual_risk").alias("risk"),
            "quiet_weeks",
            "reason_rank",
            "signal",
            "period",
            "recent",
            "usual_week",
            "risk_drop",
            _format_reason(is_fallback).alias("reason"),
        )
    )


def _latest_week_with_baseline(weekly_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return each repo's latest row with baseline means (``usual``) up to its last active week."""
    week = F.col("week_start")
    last_active = F.max(F.when(F.col("activity_score") > 0, week)).over(
        Window.partitionBy("repo_name")
    )
    in_baseline_period = week <= F.coalesce("last_active", week)
    is_inactive = F.col("last_active").isNull() | (week > F.col("last_active"))
    means = [
        F.avg(F.when(in_baseline_period, F.col(name))).alias(name) for name in columns
    ]
    return (
        weekly_df.withColumn("last_active", last_active)
        .groupBy("repo_name")
        .agg(
            F.max_by(F.struct(week, *FEATURES), week).alias("last"),
            F.struct(*means).alias("usual"),
            F.count_if(is_inactive).alias("quiet_weeks"),
        )
        .select("repo_name", "last.*", "usual", "quiet_weeks")
    )


def _signal_drop(name: str) -> Column:
    """Return a signal's baseline and the first of its count and trailing average to be below it."""
    baseline = F.col(f"usual.{name}")
    decline = F.when(
        F.col(name)
        < (F.round(baseline) if name in _SIGNAL_DISPLAY_NAMES else baseline),
        F.struct(
            F.lit("this week").alias("period"),
            F.col(name).cast("double").alias("recent"),
        ),
    )
    if avg_col := BASELINE_COLUMN.get(name):
        period = F.lit("a week in the four weeks before").alias("period")
        trailing_avg = F.struct(period, F.col(avg_col).alias("recent"))
        decline = decline.when(F.col(avg_col) < baseline, trailing_avg)
    return F.struct(
        F.lit(_SIGNAL_DISPLAY_NAMES.get(name, _FALLBACK_REASON)).alias("signal"),
        decline["period"].alias("period"),
        decline["recent"].alias("recent"),
        baseline.alias("usual_week"),
    )


def _with_signal_at_baseline(signals_df: DataFrame) -> DataFrame:
    """Raise each row's ``signal`` count and trailing average to at least the baseline."""
    overrides = {}
    for name, signal in _SIGNAL_DISPLAY_NAMES.items():
        baseline = F.when(F.col("signal") == signal, F.col("usual_week"))
        overrides[name] = F.greatest(name, F.round(baseline))
        if name in BASELINE_COLUMN:
            overrides[BASELINE_COLUMN[name]] = F.greatest(
                BASELINE_COLUMN[name], baseline
            )
    return with_scores(signals_df.withColumns(overrides))


def _format_reason(is_fallback: Column) -> Column:
    recent, baseline = (
        F.expr(f"format_number({name}, '0.###')") for name in ("recent", "usual_week")
    )
    decline = F.format_string(
        "%s: %s %s, usually %s", "signal", recent, "period", baseline
    )
    summary = F.when(F.col("recent").isNotNull(), decline).otherwise(
        "activity is no lower than usual"
    )
    effect = F.format_string(
        "a month at the usual level would put the risk at %.2f", "risk"
    )
    return F.concat_ws(
        "; ",
        summary,
        F.when(is_fallback, "no single change explains the alert").otherwise(effect),
    )

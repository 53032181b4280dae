"""Classification metrics for evaluating alert flags against labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.risk.labels import filter_labelled

METRICS = ("accuracy", "precision", "recall", "f1")
THRESHOLD_PERCENTS = tuple(range(5, 100, 5))

# Each cell of the confusion matrix, as (flagged, label).
CONFUSION_CELLS = {"tp": (True, 1), "fp": (True, 0), "fn": (False, 1), "tn": (False, 0)}


def confusion_counts(weight: Column | int = 1) -> list[Column]:
    """Build the four weighted confusion matrix aggregates from ``flagged`` and ``label``."""
    counts = []
    for name, (flagged, label) in CONFUSION_CELLS.items():
        in_cell = (F.col("flagged") == flagged) & (F.col("label") == label)
        counts.append(F.coalesce(F.sum(F.when(in_cell, weight)), F.lit(0)).alias(name))
    return counts


def with_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts. Undefined metrics are null."""
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    return confusion_df.withColumns(
        {
            "accuracy": F.try_divide(tp + tn, tp + fp + fn + tn),
            "precision": F.try_divide(tp, tp + fp),
            "recall": F.try_divide(tp, tp + fn),
            "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def overall_metrics(scored_df: DataFrame) -> dict[str, float | None]:
    """Compute accuracy, precision, recall and F1 over all scored, labelled rows."""
    return (
        with_metrics(scored_df.agg(*confusion_counts()))
        .select(*METRICS)
        .first()
        .asDict()
    )


def decline_rule_metrics(weekly_df: DataFrame) -> DataFrame:
    """Compute confusion counts and metrics for three baseline rules a useful model must beat."""
    rules = {
        "negative_momentum": F.col("momentum_delta") < 0,
        "zero_activity": F.col("activity_score") == 0,
        "always": F.lit(True),
    }
    return with_metrics(
        _confusion_by_rule(filter_labelled(weekly_df), rules, "rule_name")
    )


def threshold_table(
    scored_df: DataFrame,
    min_precision: float,
    threshold_pcts: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Compute precision and recall at each threshold, and mark the best one as ``chosen``.

    The chosen threshold maximizes recall subject to ``min_precision``. Ties go to the highest.
    """
    rules = {percent: F.col("risk") >= percent / 100 for percent in threshold_pcts}
    metrics_df = with_metrics(_confusion_by_rule(scored_df, rules, "threshold_pct"))
    rank_key = F.when(
        F.col("precision") >= min_precision, F.struct("recall", "threshold_pct")
    )
    return metrics_df.select(
        "threshold_pct",
        row_count(),
        positive_count(),
        "tp",
        "fp",
        "precision",
        "recall",
        (rank_key == F.max(rank_key).over(Window.partitionBy()))
        .eqNullSafe(True)
        .alias("chosen"),
    )


def calibration(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare the mean predicted risk with the observed abandonment rate in each risk bin.

    Training penalizes false negatives more than false positives, so predicted risks tend to
    exceed the observed rates.
    """
    bin_index = F.least(F.floor(F.col("risk") * num_bins), F.lit(num_bins - 1))
    edges = (bin_index / num_bins).alias("risk_from"), (
        (bin_index + 1) / num_bins
    ).alias("risk_to")
    return scored_df.groupBy(*edges).agg(
        F.count("*").alias("row_count"),
        F.avg("risk").alias("mean_risk"),
        F.avg("label").alias("abandoned_share"),
    )


def row_count() -> Column:
    """Return the total row count as the sum of the confusion matrix cells."""
    return F.expr(" + ".join(CONFUSION_CELLS)).alias("row_count")


def positive_count() -> Column:
    """Return the number of rows with label 1 from the confusion counts."""
    return (F.col("tp") + F.col("fn")).alias("positives")


def _confusion_by_rule(
    df: DataFrame, rules: Mapping[str | int, Column], key_col: str
) -> DataFrame:
    """Compute one row of confusion counts per rule in a single pass, even for empty input."""
    counts_df = df.groupBy("label", F.array(*rules.values()).alias("flags")).count()
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("count")
    )
    return (
        counts_df.unionByName(placeholder_df, allowMissingColumns=True)
        .select("*", F.posexplode(F.lit(list(rules))).alias("rule_no", key_col))
        .withColumn("flagged", F.col("flags")[F.col("rule_no")])
        .groupBy(key_col)
        .agg(*confusion_counts(F.col("count")))
    )

"""Training labels for the abandonment risk model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators.weekly import repo_history_window
from ebbwatch.schemas import SILENT_WEEKS, WEEKLY_SCHEMA

TRAINING_SCHEMA = f"{WEEKLY_SCHEMA}, future_activity bigint, label int"


def with_labels(weekly_df: DataFrame, horizon: int = SILENT_WEEKS) -> DataFrame:
    """Add ``label`` to gap-filled weekly rows: 1 if the repo's next ``horizon`` weeks all score 0.

    ``future_activity`` is those weeks' total score. Both are null until the weeks have passed.
    """
    window = repo_history_window().rowsBetween(1, horizon)
    future_activity = F.when(
        F.count("*").over(window) == horizon, F.sum("activity_score").over(window)
    )
    return weekly_df.withColumn("future_activity", future_activity).withColumn(
        "label", (F.col("future_activity") == 0).cast("int")
    )


def filter_labelled(weekly_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null label."""
    return weekly_df.filter(F.col("label").isNotNull())

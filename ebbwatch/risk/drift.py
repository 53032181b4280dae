"""Feature drift detection between recent weeks and the training data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.times import WEEK, periods_between, add_seconds
from ebbwatch.schemas import FEATURES, SILENT_WEEKS


def feature_drift(weekly_df: DataFrame, recent_weeks: int = SILENT_WEEKS) -> DataFrame:
    """Compare each feature's distribution in each recent week with its training distribution.

    ``weekly_df`` must be gap-filled. The training data is the labelled weeks, which precede the
    last ``recent_weeks``. ``distance`` is the exact Kolmogorov-Smirnov statistic of the values
    rounded to six decimals, with null averages treated as 0. It is null if there are no training
    weeks. The empirical CDFs are computed over a feature's distinct values, whose cardinality
    stays low regardless of the number of repos.
    """
    last_week = F.max("week_start").over(Window.partitionBy("repo_name"))
    # The sample ID is the age in weeks, capped so that all training rows share the highest ID.
    sample_id = F.least(
        periods_between("week_start", "last_week", WEEK), F.lit(recent_weeks)
    )
    sample_ids = range(recent_weeks + 1)
    value = F.col("value")
    agg_exprs = [
        F.sum(F.when(F.col("sample") == i, expr).otherwise(0)).alias(f"{name}_{i}")
        for i in sample_ids
        for name, expr in (("rows", F.lit(1)), ("total", value))
    ]
    histogram_df = (
        weekly_df.withColumn("last_week", last_week)
        .withColumn("sample", sample_id)
        .withColumns({name: F.zeroifnull(name).cast("double") for name in FEATURES})
        .unpivot(["last_week", "sample"], list(FEATURES), "feature", "value")
        .groupBy("last_week", "feature", F.round(value, 6).alias("level"))
        .agg(*agg_exprs)
    )
    feature_window = Window.partitionBy("feature")
    cdf_cols = {
        f"share_{i}": F.try_divide(
            F.sum(f"rows_{i}").over(feature_window.orderBy("level")),
            F.sum(f"rows_{i}").over(feature_window),
        )
        for i in sample_ids
    }
    means = [F.try_divide(F.sum(f"total_{i}"), F.sum(f"rows_{i}")) for i in sample_ids]
    weekly_stats = [
        F.struct(
            add_seconds("last_week", -age * WEEK).alias("week_start"),
            "feature",
            means[recent_weeks].alias("training_mean"),
            means[age].alias("week_mean"),
            F.max(F.abs(F.col(f"share_{age}") - F.col(f"share_{recent_weeks}"))).alias(
                "distance"
            ),
        )
        for age in range(recent_weeks)
    ]
    return (
        histogram_df.withColumns(cdf_cols)
        .groupBy("feature", "last_week")
        .agg(F.array(*weekly_stats).alias("weeks"))
        .select(F.inline("weeks"))
        .filter(F.col("week_mean").isNotNull())
    )

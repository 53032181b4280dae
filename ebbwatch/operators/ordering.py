"""First-row, row-number and lag operators for groups that may be too large for one task.

A window over a group runs in a single task. These operators instead split the rows into evenly
sized range partitions, process each one, and carry one summary row across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row per key. Partial aggregation reduces duplicates before the shuffle."""
    value_struct = F.struct(*[name for name in df.columns if name != key])
    first_rows = df.groupBy(key).agg(
        F.min_by(value_struct, F.struct(*order_by)).alias("first")
    )
    return first_rows.select(key, "first.*")


def top_rows(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a leading ``row_no``. Each task keeps only that many."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("row_no"), "*")


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add the 1-based row number within each group as ``place``, and the ``group_size``.

    The ordering must have no ties. The input is read twice and should be cheap to compute.
    """
    partitioned = _range_partition(df, group_by, order_by)
    group_window = Window.partitionBy(*group_by)
    row_offset = F.sum("count").over(group_window.orderBy("slice")) - F.col("count")
    offsets = (
        partitioned.groupBy(*group_by, "slice")
        .count()
        .withColumns(
            {"earlier": row_offset, "group_size": F.sum("count").over(group_window)}
        )
        .drop("count")
    )
    local_row_num = F.row_number().over(
        Window.partitionBy(*group_by, "slice").orderBy(*order_by)
    )
    return (
        partitioned.join(offsets, [*group_by, "slice"])
        .withColumn("place", F.col("earlier") + local_row_num)
        .drop("slice", "earlier")
    )


def with_previous_row(df: DataFrame, group_by: str, order_by: str) -> DataFrame:
    """Add the preceding row in each group as the struct ``previous``, null for the first row.

    The ordering must have no ties. The input is read twice and should be cheap to compute.
    """
    row_struct = F.struct(*df.columns)
    partitioned = _range_partition(df, [group_by], [order_by])
    boundary_rows = (
        partitioned.groupBy(group_by, "slice")
        .agg(F.max_by(row_struct, order_by).alias("carried"))
        .withColumn(
            "carried",
            F.lag("carried").over(Window.partitionBy(group_by).orderBy("slice")),
        )
        .filter(F.col("carried").isNotNull())
    )
    local_lag = F.lag(row_struct).over(
        Window.partitionBy(group_by, "slice").orderBy(order_by)
    )
    return partitioned.join(boundary_rows, [group_by, "slice"], "left").select(
        *df.columns, F.coalesce(local_lag, "carried").alias("previous")
    )


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add the range partition id as ``slice``, materializing because the bounds are sampled."""
    partitioned = df.repartitionByRange(*group_by, *order_by)
    return materialize(partitioned.withColumn("slice", F.spark_partition_id()))

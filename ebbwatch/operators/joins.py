"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.sources.scratch import materialize_with_metric

BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_HASHED_ROW = 96


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join two DataFrames, spreading hot keys on the left side across multiple tasks.

    Spark broadcasts the right side if it is small enough. Otherwise adaptive query execution splits
    skewed partitions, but only if the join shares no shuffle with an upstream or downstream
    aggregation or window. Adding the keys' hash as a join key forces dedicated shuffles.
    """
    key_hash = F.xxhash64(*keys)
    left = left.withColumn("key_hash", key_hash)
    right = right.withColumn("key_hash", key_hash)
    return left.join(right, [*keys, "key_hash"], how).drop("key_hash")


def prepare_join_side(
    df: DataFrame, extra_bytes: Column | int = 0, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Materialize one side of a join, adding a broadcast hint if it fits in ``broadcast_bytes``.

    ``extra_bytes`` is the per-row size beyond a key and a few numbers. A larger side is shuffled.
    """
    materialized, size = materialize_with_metric(
        df, F.sum(F.lit(_BYTES_PER_HASHED_ROW) + extra_bytes)
    )
    return F.broadcast(materialized) if (size or 0) <= broadcast_bytes else materialized

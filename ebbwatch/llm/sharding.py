"""Split an ordered table into contiguous, size-balanced shards without Python UDFs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.frames import unique_column_name
from ebbwatch.llm.prefix_sums import PrefixSums
from ebbwatch.llm.words import utf8
from ebbwatch.sources.scratch import materialize

RECORD_OVERHEAD_BYTES = 16
MAX_SHARDS = 1_000_000
_PARTITION_BYTES = 256 * 1024 * 1024


def record_bytes(text: Column | str) -> Column:
    """Return the record size: the text's UTF-8 byte length (0 for null) plus a fixed overhead."""
    return F.octet_length(utf8(text)).cast("bigint") + RECORD_OVERHEAD_BYTES


def with_shards(
    df: DataFrame, n_shards: int, order_by: Sequence[Column], size: Column
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and zero-based row index in it (``slot``).

    Rows are sorted by ``order_by`` and the cumulative size is split into equal ranges. Each row is
    assigned to the shard containing its midpoint, so no shard deviates from the target size by
    more than the largest row. Shards can be empty if there are too few rows or a row exceeds the
    target size.

    Nulls sort first and a null size counts as 0. Ties are broken by size, and duplicate rows get
    consecutive positions. No task needs to hold an entire shard.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
    prefix_sums = PrefixSums(df, order_by, size, _PARTITION_BYTES)
    prefix_col, shard_col, first_row_col = (
        unique_column_name(df, n) for n in ("place", "shard_no", "first_row")
    )
    prefix = F.col(prefix_col)
    twice_midpoint = (2 * prefix["size_before"] + prefix["size"]).cast("decimal(20,0)")
    raw_shard_id = F.call_function(
        "div", twice_midpoint * n_shards, F.lit(2 * max(prefix_sums.total, 1))
    )
    shard_id = F.least(raw_shard_id, F.lit(n_shards - 1)).cast("int")
    shard_offsets = materialize(
        prefix_sums.summed_keys(prefix_col)
        .groupBy(shard_id.alias(shard_col))
        .agg(F.min(prefix["rows_before"]).alias(first_row_col))
    )
    output_columns = {
        "size": prefix["size"],
        "shard": F.col(shard_col),
        "slot": prefix["rows_before"] - F.col(first_row_col),
    }
    return (
        prefix_sums.summed_rows(prefix_col)
        .withColumn(shard_col, shard_id)
        .join(F.broadcast(shard_offsets), shard_col, "left")
        .withColumns(output_columns)
        .drop(prefix_col, shard_col, first_row_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``with_shards`` to a new Parquet directory, partitioned by shard.

    The rows are already range-partitioned by sort key, so each file holds consecutive slots.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )

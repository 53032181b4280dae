"""Event id deduplication whose cost scales with batch size rather than history size.

Ids increase roughly with time, so existing ids are partitioned into *blocks* of consecutive ids.
A batch reads only the blocks its own ids fall into: the latest, plus one for each late-arriving
event. Ids never expire, so deduplication is exact no matter how late a duplicate arrives.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators.joins import BROADCAST_BYTES

BLOCK_COLUMN = "id_block"
BLOCK_BITS = 22
NO_ID_BLOCK = -1
_MAX_LISTED_BLOCKS = 10_000
_BYTES_PER_HASH_ENTRY = 48

# The blocks that a batch touches, or None if there are too many to list and a full scan is needed.
Blocks = Sequence[int] | None


def with_block(df: DataFrame) -> DataFrame:
    """Add the block column derived from ``id``. Null and non-numeric ids get ``NO_ID_BLOCK``."""
    block = F.shiftright(F.col("id").try_cast("bigint"), BLOCK_BITS)
    return df.withColumn(BLOCK_COLUMN, F.coalesce(block, F.lit(NO_ID_BLOCK)))


def repartition_by_block(df: DataFrame) -> DataFrame:
    """Add the block column and rebalance on it to write fewer files per block."""
    return with_block(df).hint("rebalance", BLOCK_COLUMN)


def block_glob(blocks: Blocks) -> str:
    """Return a glob matching the partition folders of the given blocks."""
    return (
        f"{BLOCK_COLUMN}=*"
        if blocks is None
        else f"{BLOCK_COLUMN}={{{','.join(map(str, blocks))}}}"
    )


def collect_blocks(df: DataFrame) -> Blocks:
    """Return the distinct id blocks in ``df``, or None if there are too many to list."""
    return _collect_block_stats(df)[0]


def anti_join_by_id(
    df: DataFrame,
    read_blocks: Callable[[Blocks], DataFrame],
    broadcast_bytes: int = BROADCAST_BYTES,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``df`` whose ``id`` is not in the blocks loaded by ``read_blocks``.

    If the estimated size of the incoming ids is within ``broadcast_bytes``, they are broadcast to
    filter the block scan, which avoids shuffling the blocks. ``df`` is read more than once and
    should be cached or materialized. It is read only once if ``ids`` is given: a cached or
    materialized DataFrame containing every id in ``df``, such as the input it was aggregated from.
    """
    ids = (df if ids is None else ids).select("id")
    blocks, id_bytes = _collect_block_stats(ids)
    if id_bytes is None:
        return df
    existing_ids = read_blocks(blocks).select("id")
    if id_bytes <= broadcast_bytes:
        existing_ids = existing_ids.join(F.broadcast(ids), "id", "left_semi")
    return df.join(existing_ids, "id", "left_anti")


def _collect_block_stats(df: DataFrame) -> tuple[Blocks, int | None]:
    estimated_bytes = F.sum(
        F.octet_length(F.col("id").cast("string")) + _BYTES_PER_HASH_ENTRY
    )
    distinct_blocks = F.slice(F.collect_set(BLOCK_COLUMN), 1, _MAX_LISTED_BLOCKS + 1)
    blocks, id_bytes = with_block(df).agg(distinct_blocks, estimated_bytes).first()
    return blocks if len(blocks) <= _MAX_LISTED_BLOCKS else None, id_bytes

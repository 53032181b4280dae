"""Apply the retention policy to the bronze layer."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.sources.bronze import PARTS
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.tables import bronze_table

RETENTION_DAYS = 60
_CONCURRENT_WRITES = 8


def apply_bronze_retention(
    spark: SparkSession, bronze_path: str, as_of: date, days: int = RETENTION_DAYS
) -> DataFrame:
    """Delete bronze events dated more than ``days`` before ``as_of`` and return stats per type.

    Undated events are retained. Fully expired partitions are truncated without being reread, and
    partitions with no expired rows are untouched. Only partially expired partitions are rewritten,
    and their old files are replaced once the new ones are complete.
    """
    bronze = bronze_table(spark, bronze_path)
    is_expired = (F.col("event_date") < as_of - timedelta(days=days)).eqNullSafe(True)
    partition_stats = materialize(
        bronze.read_parts()
        .groupBy(*PARTS)
        .agg(
            F.count("*").alias("rows_before"),
            F.count_if(is_expired).alias("rows_removed"),
        )
    )
    to_rewrite, to_truncate = _find_expired_partitions(partition_stats)
    if to_rewrite:
        needs_rewrite = F.concat_ws("/", *PARTS).isin(["/".join(p) for p in to_rewrite])
        bronze.replace_partitions(
            bronze.read_parts().filter(needs_rewrite & ~is_expired)
        )
    with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
        list(pool.map(lambda partition: bronze.empty_part(*partition), to_truncate))
    stats_before = partition_stats.groupBy("type").agg(
        *[F.sum(name).alias(name) for name in ("rows_before", "rows_removed")]
    )
    stats_after = (
        bronze.read()
        .groupBy("type")
        .agg(F.count("*").alias("rows_kept"), F.min("event_date").alias("oldest_kept"))
    )
    return stats_before.join(stats_after, "type", "left").fillna({"rows_kept": 0})


def _find_expired_partitions(
    partition_stats: DataFrame,
) -> tuple[list[list[str]], list[list[str]]]:
    """Return the partially and fully expired partitions. A fully expired month is listed once."""
    all_expired = F.col("rows_removed") == F.col("rows_before")
    month_expired = F.bool_and(all_expired).over(Window.partitionBy("type", "month"))
    partition = F.when(month_expired, F.array("type", "month")).otherwise(
        F.array(*PARTS)
    )
    affected = (
        partition_stats.withColumn("part", partition)
        .filter(F.col("rows_removed") > 0)
        .select("part", all_expired)
        .distinct()
        .collect()
    )
    return [p for p, truncate in affected if not truncate], [
        p for p, truncate in affected if truncate
    ]

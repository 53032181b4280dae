"""Distributed prefix sums over a whole table, without moving it into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ebbwatch.llm.frames import unique_column_name
from ebbwatch.sources.scratch import materialize, materialize_with_metric

MAX_PARTITIONS = 200_000


class PrefixSums:
    """Cumulative sums of row sizes in a given sort order.

    Rows are split into range partitions of about ``partition_size``. Partition bounds and totals
    come from ``keys``, a materialized table of just the sort keys, so the full rows are shuffled
    only once. The bounds are then fixed, so a retried task gets the same rows. One bound and one
    total per partition are broadcast, at most ``MAX_PARTITIONS`` of each.

    Nulls sort first, ties are broken by size, and a null size counts as 0. ``order_by`` and
    ``size`` must be deterministic.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[Column],
        size: Column,
        partition_size: int,
    ):
        fields = [
            column.alias(f"order_{index}") for index, column in enumerate(order_by)
        ]
        self._key = F.struct(
            *fields, F.coalesce(size.cast("bigint"), F.lit(0)).alias("size")
        )
        self._rows = df
        self.keys, total = materialize_with_metric(
            df.select(self._key.alias("key")), F.sum("key.size")
        )
        self.total: int = total or 0
        min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._bounds = self._range_bounds(
            min(max(min_partitions, self.total // partition_size), MAX_PARTITIONS)
        )
        self._offsets = materialize(self._partition_offsets())

    def summed_rows(self, output_column: str) -> DataFrame:
        """Return the rows with an added struct of ``size``, ``size_before`` and ``rows_before``."""
        return self._summed(self._rows, self._key, output_column)

    def summed_keys(self, output_column: str) -> DataFrame:
        """Add the ``summed_rows`` struct to ``keys``. Cheaper when the full rows are not needed."""
        return self._summed(self.keys, F.col("key"), output_column)

    def _summed(self, df: DataFrame, sort_key: Column, output_column: str) -> DataFrame:
        key, partition, offset = (
            unique_column_name(df, n) for n in ("sort_key", "range", "offset")
        )
        window = (
            Window.partitionBy(partition)
            .orderBy(key)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        size = F.col(key)["size"]
        partition_offset = F.col(offset)
        sums = F.struct(
            size.alias("size"),
            (partition_offset["size"] + F.sum(size).over(window) - size).alias(
                "size_before"
            ),
            (partition_offset["rows"] + F.count("*").over(window) - 1).alias(
                "rows_before"
            ),
        )
        return (
            df.withColumn(key, sort_key)
            .withColumn(partition, self._partition_of(F.col(key)))
            .repartitionById(len(self._bounds) + 1, partition)
            .join(F.broadcast(self._offsets.toDF(partition, offset)), partition, "left")
            .withColumn(output_column, sums)
            .drop(key, partition, offset)
        )

    def _range_bounds(self, num_partitions: int) -> list[str]:
        """Return the sorted minimum keys of all range partitions except the first, as JSON."""
        partitioned_keys = self.keys.repartitionByRange(num_partitions, "key")
        min_keys = (
            partitioned_keys.withColumn("range", F.spark_partition_id())
            .groupBy("range")
            .agg(F.min("key").alias("key"))
        )
        sorted_keys = F.sort_array(F.collect_list("key"))
        return min_keys.agg(
            F.transform(sorted_keys, lambda key: F.to_json(key))
        ).first()[0][1:]

    def _partition_of(self, key: Column) -> Column:
        """Find a key's partition ID (the number of bounds at or below it) by binary search."""
        key_type = self.keys.schema["key"].dataType
        bounds = F.from_json(F.lit(f"[{','.join(self._bounds)}]"), ArrayType(key_type))
        steps = [2**power for power in range(len(self._bounds).bit_length(), -1, -1)]

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, index + step - 1) <= key, index + step
            ).otherwise(index)

        return F.aggregate(F.lit(steps), F.lit(0), advance)

    def _partition_offsets(self) -> DataFrame:
        totals = (
            self.keys.select(
                self._partition_of(F.col("key")).alias("range"), "key.size"
            )
            .groupBy("range")
            .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        )
        offsets = [
            (F.sum(column).over(Window.orderBy("range")) - F.col(column)).alias(column)
            for column in ("size", "rows")
        ]
        return totals.select("range", F.struct(*offsets).alias("offset"))

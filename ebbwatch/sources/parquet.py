"""Tables stored as Parquet folders."""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ebbwatch.sources.database import DatabaseTable
from ebbwatch.sources.folders import Folder
from ebbwatch.sources.id_blocks import (
    BLOCK_COLUMN,
    Blocks,
    anti_join_by_id,
    block_glob,
    repartition_by_block,
)
from ebbwatch.sources.revisions import Revision, RevisionLog
from ebbwatch.sources.scratch import empty_dataframe


class ParquetTable:
    """A folder of Parquet files with a declared schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self._partition_by = list(partition_by)

    def create_if_missing(self) -> None:
        self.folder.create()

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder.path)

    def read_newest(self, column: str, limit: int) -> DataFrame:
        """Read all rows. Unlike with JDBC, Spark's own top-k finds the latest rows fastest."""
        return self.read()

    def replace(self, df: DataFrame) -> int:
        """Overwrite the entire table and return the number of rows written."""
        return self._write(df, "overwrite", partitionOverwriteMode="static")

    def replace_partitions(self, df: DataFrame) -> int:
        """Overwrite only the partitions present in ``df``, which may be read from this table."""
        return self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written."""
        # Hadoop commits all task output under the job's attempt id, which is otherwise always 0.
        # A random id prevents this job from committing files left behind by a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
        }
        return self._write(df, "append", **attempt_options)

    def _write(self, df: DataFrame, mode: str, **options: str) -> int:
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write.options(
            **options
        )
        writer.parquet(self.folder.path, mode=mode, partitionBy=self._partition_by)
        return observation.get["rows"]


class IdTable(ParquetTable):
    """A Parquet table with one row per ``id``, partitioned by id block."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, partition_by=[BLOCK_COLUMN])

    def read(self) -> DataFrame:
        return self._read([""])

    def read_blocks(self, blocks: Blocks) -> DataFrame:
        """Read the given id blocks, plus any unpartitioned files written by other tools."""
        if self.folder.is_single_file():
            return self.read()
        return self._read(self.folder.names(f"{{{block_glob(blocks)},*.parquet}}"))

    def file_names(self) -> set[str]:
        """Return the names of the table's data files. Later writes never reuse a name."""
        partition_files = self.folder.names(f"{block_glob(None)}/*.parquet")
        return {*partition_files, *self.folder.names("*.parquet")}

    def read_appended(self, previous_files: set[str]) -> DataFrame:
        """Read the rows appended since a ``file_names`` snapshot, without opening its files."""
        return self.read().filter(~F.col("_metadata.file_name").isin(previous_files))

    def insert_absent(self, df: DataFrame, ids: DataFrame | None = None) -> int:
        """Insert rows with new ids and return their count.

        ``df`` should be cached or materialized unless ``ids`` is given (see ``anti_join_by_id``).
        """
        return self.append(anti_join_by_id(df, self.read_blocks, ids=ids))

    def _read(self, names: list[str]) -> DataFrame:
        if not names:
            return empty_dataframe(self.spark, self.schema)
        paths = [self.folder / name for name in names]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(self, df: DataFrame, mode: str, **options: str) -> int:
        return super()._write(repartition_by_block(df), mode, **options)


class KeyedTable(ParquetTable):
    """A merge-on-read Parquet table that supports upserts by key.

    An upsert writes only the changed rows, under ``_revisions``, and ``read`` merges them with the
    base data. After ``max_changes`` upserts they are compacted into a new full snapshot. Tools that
    read the folder directly see the table as of the last ``replace``.

    Each upsert is also applied to the ``served`` database table before the revision is committed.
    After a crash the same rows are recomputed and upserted again, so the two stay in sync.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        max_changes: int = 16,
        served: DatabaseTable | None = None,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.revisions = RevisionLog(spark, self.folder / "_revisions")
        self._max_changes = max_changes
        self._served = served
        # Spark 4.1 plans no shuffle after a union of co-partitioned inputs, but can then run the
        # union as a plain concatenation if it reuses their shuffles, producing duplicate keys.
        spark.conf.set("spark.sql.unionOutputPartitioning", False)

    def read(self, revision: Revision | None = None) -> DataFrame:
        """Read the table as of a revision, defaulting to the latest."""
        return self._merged(revision or self.revisions.current(), lambda df: df)

    def lookup(self, revision: Revision, keys_df: DataFrame) -> DataFrame:
        """Return rows matching ``keys_df`` on a full or partial key. Only matches are merged."""
        keys_df = keys_df.distinct()
        return self._merged(
            revision, lambda df: df.join(keys_df, keys_df.columns, "left_semi")
        )

    def upsert(self, revision: Revision, df: DataFrame) -> DataFrame:
        """Upsert ``df`` (one row per key) and return the written rows, including extra columns."""
        change_dir = revision.write(
            "changes", df.withColumn("revision", F.lit(revision.number))
        )
        revision.parts["changes"] = [*revision.folders("changes"), change_dir]
        if self._served:
            self._served.upsert(revision.read([change_dir], self.schema))
        if len(revision.folders("changes")) >= self._max_changes:
            self.rewrite(revision, self.read(revision).hint("rebalance"))
        return revision.read([change_dir], df.schema.toDDL())

    def rewrite(self, revision: Revision, df: DataFrame) -> None:
        """Write ``df`` as the new full snapshot. Unlike ``replace``, this is atomic for readers."""
        revision.parts.update(full=[revision.write("full", df)], changes=[])

    def _merged(
        self, revision: Revision, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        snapshot_dirs = revision.folders("full")
        change_dirs = revision.folders("changes")
        base_df = (
            revision.read(snapshot_dirs, self.schema)
            if snapshot_dirs
            else super().read()
        )
        df = filter_fn(base_df)
        if change_dirs:
            changes_df = filter_fn(
                revision.read(change_dirs, f"{self.schema}, revision int")
            )
            if len(change_dirs) > 1:
                latest_row = F.max_by(F.struct(*base_df.columns), "revision").alias(
                    "row"
                )
                changes_df = (
                    changes_df.groupBy(self.key).agg(latest_row).select("row.*")
                )
            df = df.join(changes_df, self.key, "left_anti").unionByName(
                changes_df.drop("revision")
            )
        return df.select(base_df.columns)

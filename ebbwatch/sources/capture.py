"""Captures: snapshots of all system inputs and stored data, as six Parquet tables in one folder.

To run a job that expects files or a topic, the captured rows are replayed unchanged into a
scratch folder in their original source format.
"""

import math
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch import schemas
from ebbwatch.sources.folders import Folder
from ebbwatch.sources.scratch import scratch_folder
from ebbwatch.sources.tables import RawTable, raw_table
from ebbwatch.sources.topics import FolderTopic, publish_files

SCHEMAS = {
    "archive_events": schemas.ARCHIVE_EVENTS_SCHEMA,
    "archive_lines": "file_name string, line string",
    "watchlist_lines": "line string",
    "api_pages": schemas.PAGES_SCHEMA,
    "topic_messages": "seq bigint, arrived_at timestamp, value string",
    "stored_events": schemas.RAW_EVENTS_SCHEMA,
}

# Bounds on captured bytes per replayed file: large enough to justify a task, small enough for one
# task to process. Within these bounds, each batch has one file per core.
_MIN_FILE_BYTES = 64 * 1024
_MAX_FILE_BYTES = 32 * 1024 * 1024


class Capture:
    """Reads the tables in ``data_dir`` and replays them to streams in ``batches`` micro-batches."""

    def __init__(self, spark: SparkSession, data_dir: str, batches: int = 3):
        self.spark = spark
        self._folder = Folder(spark, str(data_dir))
        self._batches = batches
        self._scratch: Folder | None = None
        self._scratch_lock = Lock()

    @property
    def scratch(self) -> Folder:
        """Lazily created folder for replayed inputs and job outputs."""
        with self._scratch_lock:
            self._scratch = self._scratch or scratch_folder(self.spark)
        return self._scratch

    def path(self, table: str) -> str:
        return self._folder / f"{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def messages(self) -> DataFrame:
        """Return the captured single-partition topic in ``schemas.MESSAGES_SCHEMA`` format."""
        slot = F.lit(0).cast("bigint").alias("slot")
        return self.read("topic_messages").select("seq", slot, "arrived_at", "value")

    def files_per_batch(self, table: str) -> int:
        """Return the number of files per micro-batch when replaying a table."""
        batch_bytes = self._folder.size(f"{table}.parquet") / self._batches
        num_tasks = min(
            self.spark.sparkContext.defaultParallelism, batch_bytes // _MIN_FILE_BYTES
        )
        return int(max(1, num_tasks, math.ceil(batch_bytes / _MAX_FILE_BYTES)))

    def replay_watchlist(self) -> str:
        """Write the watchlist as text and return its path."""
        self.read("watchlist_lines").write.text(self.scratch / "watchlist")
        return self.scratch / "watchlist"

    def replay_dumps(self) -> str:
        """Write the dump lines to files with their original compression and return the folder.

        Lines are repartitioned evenly because gzip is not splittable: one task reads each file.
        """
        lines_df = self.read("archive_lines")
        files_per_batch = self.files_per_batch("archive_lines")
        is_gzipped = F.col("file_name").endswith(".gz")
        for codec, condition, num_files in [
            ("gzip", is_gzipped, files_per_batch * max(1, self._batches - 1)),
            ("none", ~is_gzipped, files_per_batch),
        ]:
            repartitioned_df = (
                lines_df.filter(condition).select("line").repartition(num_files)
            )
            repartitioned_df.write.mode("append").text(
                self.scratch / "dumps", compression=codec
            )
        return self.scratch / "dumps"

    def replay_pages(self) -> str:
        """Write the API responses to a landing folder in request order and return its path."""
        landing = Folder(self.spark, self.scratch / "pages")
        self._land_in_batches(
            self.read("api_pages"), "api_pages", F.col("poll_id"), landing
        )
        return landing.path

    def replay_topic(self, by_arrival: bool = False) -> FolderTopic:
        """Publish the captured messages to a new topic, ordered by position or arrival time."""
        topic = FolderTopic(self.spark, self.scratch / "captured_topic")
        order_by = F.unix_micros("arrived_at") if by_arrival else F.col("seq")
        self._land_in_batches(self.messages(), "topic_messages", order_by, topic.folder)
        return topic

    def copy_raw_table(self) -> RawTable:
        """Return a writable copy of the stored live events."""
        table = raw_table(self.spark, self.scratch / "raw_events")
        table.replace(self.read("stored_events"))
        return table

    def _land_in_batches(
        self, df: DataFrame, table: str, order_by: Column, folder: Folder
    ) -> None:
        """Split rows into ``order_by`` ranges and publish exactly one micro-batch per range."""
        num_files = self.files_per_batch(table)
        quantiles = [(i + 1) / self._batches for i in range(self._batches)]
        upper_bounds = sorted(
            set(df.agg(F.percentile_approx(order_by, quantiles)).first()[0] or [])
        )
        for i, (start, end) in enumerate(
            zip([None, *upper_bounds], [*upper_bounds[:-1], None])
        ):
            batch_df = df if start is None else df.filter(order_by > start)
            batch_df = batch_df if end is None else batch_df.filter(order_by <= end)
            publish_files(
                batch_df.repartition(num_files, order_by),
                folder,
                f"capture-{i}",
                min_files=num_files,
            )

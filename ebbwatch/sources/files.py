"""Readers for external input files: hourly dumps, the watchlist and API responses."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ebbwatch.schemas import PAGES_SCHEMA

# By default Spark skips files a week older than the newest it has seen, and a dump that is
# downloaded late often keeps its original modification time.
_MAX_FILE_AGE = "36500d"


def read_dump_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read ``file_name`` and ``line`` from plain or gzipped dumps (files, folders or globs)."""
    lines_df = _read_text(spark, paths, "dump")
    return lines_df.select("_metadata.file_name", F.col("value").alias("line"))


def read_watchlist_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the watchlist file into a ``line`` column, accepting any line ending."""
    return _read_text(spark, path, "watch-list").toDF("line")


def read_pages(
    spark: SparkSession, landing_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Read all polled API responses currently in the landing folder."""
    return spark.read.load(
        landing_dir, file_format, PAGES_SCHEMA, recursiveFileLookup=True
    )


def stream_dump_lines(
    spark: SparkSession, landing_dir: str, max_files: int | None
) -> DataFrame:
    """Stream plain or gzipped dumps from the landing folder into a ``line`` column."""
    return file_stream_reader(spark, max_files).text(landing_dir).toDF("line")


def stream_pages(
    spark: SparkSession,
    landing_dir: str,
    max_files: int | None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream polled API responses from the landing folder, oldest file first."""
    return (
        file_stream_reader(spark, max_files)
        .schema(PAGES_SCHEMA)
        .format(file_format)
        .load(landing_dir)
    )


def file_stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    """Build a recursive stream reader that reads each file once, up to ``max_files`` per batch."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def _read_text(spark: SparkSession, paths: str | Sequence[str], kind: str) -> DataFrame:
    paths = [paths] if isinstance(paths, str) else list(paths)
    try:
        lines_df = spark.read.text(paths)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        missing_path = error.getMessageParameters()["path"]
        raise FileNotFoundError(f"no {kind} file at {missing_path}") from None
    if not lines_df.inputFiles():
        raise FileNotFoundError(
            f"no {kind} file at {', '.join(paths) or 'an empty path list'}"
        )
    return lines_df

"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ebbwatch.sources.folders import Folder


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in one JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def scratch_folder(spark: SparkSession) -> Folder:
    """Create a folder under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    folder = Folder(spark, f"{_checkpoint_root(spark)}/ebbwatch-{uuid4().hex}")
    folder.create()
    folder.remove_at_exit()
    return folder


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty and can prune from joins."""
    return spark.sql(f"SELECT CAST(NULL AS STRUCT<{schema}>) AS row LIMIT 0").select(
        "row.*"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so they are computed only once.

    Besides truncating the lineage, this gives the optimizer accurate size statistics and enables
    column pruning for each downstream read.
    """
    return _stored(rows, scratch_folder(rows.sparkSession))


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, for use in long-running jobs."""
    folder = scratch_folder(rows.sparkSession)
    try:
        yield _stored(rows, folder)
    finally:
        folder.remove()


def make_rolling_materializer(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Return a ``materialize`` for loops that deletes each result once the next is written."""
    folders: list[Folder] = []

    def materialize_next(rows: DataFrame) -> DataFrame:
        folders.append(scratch_folder(spark))
        materialized_df = _stored(rows, folders[-1])
        if len(folders) > 1:
            folders.pop(0).remove()
        return materialized_df

    return materialize_next


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _stored(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(folder / "rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder / "rows")


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ebbwatch-"))
    return sc.getCheckpointDir()

"""Helpers for applying functions to Arrow batches and adding result columns to any DataFrame."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from ebbwatch.operators.columns import with_column_once

_ROWS_PER_BATCH = 10_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def batched_udf(
    function: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` on each row of a batch."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [function(*row) for row in _iter_python_rows(columns)], arrow_type
        )

    return F.arrow_udf(apply, data_type)


def flat_map(
    df: DataFrame, function: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``function`` over rows, prefixing each result with its input row's first column.

    The function receives the remaining columns. Output is streamed in batches of bounded size.
    """
    fields = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(fields)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = enumerate(_iter_python_rows(batch.columns[1:]))
            results = (
                (index, result) for index, row in inputs for result in function(*row)
            )
            while chunk := list(islice(results, _ROWS_PER_BATCH)):
                indices, values = zip(*chunk)
                output = pa.RecordBatch.from_struct_array(pa.array(values, arrow_type))
                yield output.add_column(
                    0, batch.schema[0], batch.column(0).take(pa.array(indices))
                )

    return df.mapInArrow(apply, StructType([df.schema[0], *fields]))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once per row."""
    temp_column = unique_column_name(df, "fields")
    df = with_column_once(df, temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: F.col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key(id_column: str, text_column: str) -> Column:
    """Build the join key for results. The text hash disambiguates duplicate or null IDs."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each job, for steps that materialize their results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _iter_python_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    return zip(*[(value.as_py() for value in column) for column in columns])

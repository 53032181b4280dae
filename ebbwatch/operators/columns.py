"""Helper for adding expensive columns without repeated evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``expr`` only once per row.

    Predicate pushdown inlines a projected expression into each filter, so text would be parsed
    once per predicate and again for the output. The optimizer does not inline generators, so
    wrapping the expression in ``explode`` prevents this.
    """
    return df.withColumn(name, F.explode(F.array(expr)))

"""Column expressions for the activity features."""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbwatch.schemas import ACTIVITY_WEIGHTS, COUNT_COLUMN

_HOURS_PER_WEEK = 168


def type_counts(weight: Column | None = None) -> list[Column]:
    """Return a count aggregate per tracked ``type``, counting each row as ``weight`` events."""
    weight = F.lit(1) if weight is None else weight
    return [
        F.sum(F.when(F.col("type") == event_type, weight).otherwise(0)).alias(name)
        for event_type, name in COUNT_COLUMN.items()
    ]


def activity_score(weights: Mapping[str, int] = ACTIVITY_WEIGHTS) -> Column:
    """Return the weighted sum of the count columns that represent maintenance activity."""
    return reduce(add, (F.col(name) * weight for name, weight in weights.items()))


def momentum(pushes: Column, baseline: Column) -> Column:
    """Return pushes minus the baseline, treating a null baseline as zero."""
    return pushes - F.coalesce(baseline, F.lit(0.0))


def weekly_rate(count: Column, hours: int) -> Column:
    """Scale a count observed over ``hours`` to a weekly rate."""
    return count * _HOURS_PER_WEEK / hours

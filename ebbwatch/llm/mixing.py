"""Mix data sources following a curriculum, where each source's weight changes during training.

Training runs from position 0 to position 1. A *schedule* lists a source's weights at evenly spaced
positions, linearly interpolated: ``[3, 1]`` decays, ``[0, 0, 4]`` starts halfway, and ``[2]`` is
constant. Its integral is the source's overall weight, which sets its token target. The integral up
to a position, scaled to the target, is the source's *demand*: the cumulative number of tokens it
should have supplied by then. Documents are randomly sampled to meet the target, and each epoch is
sorted by ascending difficulty. Inverting the demand curve gives each sample its position, and
sorting by position interleaves the sources into the training order.

Raw weights need not sum to the same total at every position, so tokens are denser where the total
is high. *Normalizing* converts them to shares of the mix at each position before integrating, so
that position 0.5 is where half of all tokens have been consumed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.frames import unique_column_name
from ebbwatch.llm.prefix_sums import PrefixSums
from ebbwatch.operators.joins import BROADCAST_BYTES, prepare_join_side
from ebbwatch.sources.scratch import materialize, materialize_with_metric

_PARTITION_TOKENS = 40_000_000
_SHARE_SEGMENTS = 240
_FITTING_PASSES = 1000
_FITTING_TOLERANCE = 1e-10


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing. ``budget`` is the size of the mix as a fraction of all tokens.

    Each document is sampled at most ``max_epochs`` times. ``seed`` controls the random order within
    each source. With ``normalize``, a position is the fraction of the mix's tokens consumed so far.
    Targets take precedence when the schedules make that infeasible, such as when a source's weight
    is 0 for too long.
    """

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    broadcast_bytes: int = BROADCAST_BYTES
    normalize: bool = False

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mix needs a budget of at least 0 and at least one epoch"
            )


def with_positions(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column,
    settings: MixSettings = MixSettings(),
    source_column: str = "source",
    id_column: str = "doc_id",
    difficulty: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and each document's training ``positions``.

    ``schedules`` has one row of ``source`` and ``weights`` per source. Null is treated as a regular
    source, and a source without a schedule gets a target of 0. Documents are sampled whole, so the
    target is missed by at most half a document. Documents of size 0 or null are never sampled, and
    duplicate rows are treated as separate documents.

    Each epoch of a source is sorted by ascending ``difficulty``, nulls first, with ties randomized
    per epoch. If it is omitted, all documents tie. It does not affect which documents are sampled.

    A sample is positioned where its source's demand equals the source's cumulative token count at
    the sample's midpoint. If whole documents overshoot the target, the samples beyond it are placed
    at the end of the demand curve.

    The mix is computed on keys only, and the full rows are shuffled once. Prefix sums for a large
    source are distributed across tasks. Only the per-source table goes through a single task, and
    only the distinct schedules are collected to the driver, for normalization.
    """
    key = F.struct(
        F.col(source_column).alias("source"),
        F.col(id_column).alias("id"),
        F.coalesce(size.cast("bigint"), F.lit(0)).alias("size"),
        F.lit(difficulty).cast("double").alias("difficulty"),
    )
    keys, total_tokens = materialize_with_metric(
        docs.select(key.alias("key")), F.sum("key.size")
    )
    sizes = keys.groupBy("key.source").agg(F.sum("key.size").alias("size"))
    demands = _compute_source_demands(
        sizes, schedules, settings.budget * (total_tokens or 0), settings.max_epochs
    )
    demands = _build_source_lookup(
        demands, "demand", settings, 16 * F.size("demand.weights")
    )
    sampled_docs = materialize(_sample_documents(keys, demands, settings))
    return _attach_results(
        docs, key, _assign_positions(sampled_docs, demands, settings)
    )


def reading_level(text: Column | str, word_count: Column) -> Column:
    """Estimate difficulty as characters per word, rounded down, or null if there are no words.

    Text length would be a poor metric: sorting by it causes skew, with the largest rows in one task.
    """
    return F.floor(F.try_divide(F.length(text), word_count))


def training_order(positioned_docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sample of a document, range-sorted by ``position`` and then by id.

    ``epoch`` is the zero-based index among that document's samples.
    """
    samples = positioned_docs.drop("epoch", "position").select(
        "*", F.posexplode("positions").alias("epoch", "position")
    )
    return samples.drop("positions").orderBy("position", id_column)


def with_steps(ordered: DataFrame) -> DataFrame:
    """Add a consecutive zero-based ``step`` and ``tokens_before`` to ``training_order`` output."""
    row_id_col = unique_column_name(ordered, "number")
    offsets_col = unique_column_name(ordered, "place")
    indexed = materialize(
        ordered.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    prefix_sums = PrefixSums(
        indexed, [F.col(row_id_col)], F.col("size"), _PARTITION_TOKENS
    )
    step_columns = {
        "step": F.col(offsets_col)["rows_before"],
        "tokens_before": F.col(offsets_col)["size_before"],
    }
    return (
        prefix_sums.summed_rows(offsets_col)
        .withColumns(step_columns)
        .drop(row_id_col, offsets_col)
    )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]], source_column: str = "source"
) -> DataFrame:
    """Assign schedules round-robin to the distinct sources, in code point order with null last."""
    schedule_array = F.array(
        *[F.lit([float(weight) for weight in weights]) for weights in schedules]
    )
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    return sources.withColumn(
        "weights", F.get(schedule_array, source_index % len(schedules))
    )


def _sample_documents(
    keys: DataFrame, demands: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each document's ``key``, a unique row ``number``, and how many ``epochs`` include it.

    Each source is cycled through in a seeded random order. A document is sampled in every epoch
    where the cumulative token count at its midpoint is below the target.
    """
    sort_keys = [
        F.col("key.source"),
        F.xxhash64(F.lit(settings.seed), "key.id"),
        F.col("key"),
    ]
    prefix_sums = PrefixSums(keys, sort_keys, F.col("key.size"), _PARTITION_TOKENS)
    offsets, demand = F.col("place"), F.col("demand")
    midpoint = offsets["size_before"] - demand["size_before"] + offsets["size"] / 2
    epoch_midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(settings.max_epochs - 1)),
        lambda epoch: epoch * demand["size"] + midpoint,
    )
    within_target = F.filter(
        epoch_midpoints,
        lambda tokens: (tokens < demand["target"]) & (offsets["size"] > 0),
    )
    return _join_source_lookup(prefix_sums.summed_rows("place"), demands).select(
        "key",
        offsets["rows_before"].alias("number"),
        F.size(within_target).alias("epochs"),
    )


def _assign_positions(
    sampled_docs: DataFrame, demands: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each document's ``key`` and a ``result`` struct of the columns ``with_positions`` adds."""
    epochs = F.when(F.col("epochs") > 0, F.sequence(F.lit(0), F.col("epochs") - 1))
    samples = sampled_docs.select(
        "key", "number", F.explode_outer(epochs).alias("epoch")
    )
    epoch = F.col("epoch")
    row_id = F.col("number")
    size = F.col("key.size")
    tiebreaker = F.xxhash64(F.lit(settings.seed), epoch, row_id)
    sort_keys = [
        F.col("key.source"),
        epoch,
        F.col("key.difficulty"),
        tiebreaker,
        row_id,
    ]
    prefix_sums = PrefixSums(
        samples, sort_keys, F.when(epoch.isNotNull(), size), _PARTITION_TOKENS
    )
    source_totals = (
        sampled_docs.groupBy("key.source")
        .agg(F.sum(size * F.col("epochs")).alias("size"))
        .withColumn(
            "size_before", F.sum("size").over(Window.orderBy("source")) - F.col("size")
        )
    )
    with_totals = _join_source_lookup(
        prefix_sums.summed_rows("place"),
        _build_source_lookup(source_totals, "line", settings),
    )
    offsets = F.col("place")
    totals = F.col("line")
    demand = F.col("demand")
    midpoint = offsets["size_before"] - totals["size_before"] + size / 2
    overshoot = F.greatest(totals["size"] - demand["target"], F.lit(0.0))
    # Demand ends at the target, so map samples beyond it into its last token, preserving order.
    token_offset = F.least(
        midpoint, demand["target"] - (totals["size"] - midpoint) / (overshoot + 1)
    )
    with_curves = _with_curve(
        _join_source_lookup(with_totals, demands), demands, settings
    )
    positioned = _with_position(with_curves, F.when(epoch.isNotNull(), token_offset))
    result = F.struct(
        size.alias("size"),
        F.first(demand["size"]).alias("source_size"),
        F.first(demand["target"]).alias("target"),
        F.sort_array(F.collect_list("position")).alias("positions"),
    )
    return (
        positioned.groupBy("key", "number").agg(result.alias("result")).drop("number")
    )


def _attach_results(docs: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Add the fields of one result to each row. Each key must have as many results as rows.

    Rows and results are numbered and paired in a single shuffle. A join would shuffle rows twice.
    """
    temp_cols = [
        unique_column_name(docs, n)
        for n in ("key", "key_hash", "result", "copy", "paired")
    ]
    key_col, hash_col, result_col, row_number_col, paired_col = temp_cols
    combined = docs.withColumn(key_col, key).unionByName(
        results.toDF(key_col, result_col), allowMissingColumns=True
    )
    # Partition by the key's hash: Spark reshuffles for each window over a key containing a double.
    numbering_window = Window.partitionBy(
        hash_col, key_col, F.isnull(result_col)
    ).orderBy(result_col)
    pairing_window = Window.partitionBy(hash_col, key_col, row_number_col)
    fields = results.schema["result"].dataType.names
    return (
        combined.withColumn(hash_col, F.xxhash64(key_col))
        .repartition(hash_col)
        .withColumn(row_number_col, F.row_number().over(numbering_window))
        .withColumn(
            paired_col, F.first(result_col, ignorenulls=True).over(pairing_window)
        )
        .filter(F.isnull(result_col))
        .withColumns({field: F.col(paired_col)[field] for field in fields})
        .drop(*temp_cols)
    )


def _build_source_lookup(
    sources: DataFrame,
    struct_name: str,
    settings: MixSettings,
    extra_bytes: Column | int = 0,
) -> DataFrame:
    """Pack sources into one struct column, materialized and sized for ``_join_source_lookup``."""
    source_bytes = F.octet_length(F.concat_ws("", F.col(struct_name)["source"]))
    lookup = sources.select(F.struct("*").alias(struct_name))
    return prepare_join_side(
        lookup, source_bytes + extra_bytes, settings.broadcast_bytes
    )


def _join_source_lookup(df: DataFrame, lookup: DataFrame) -> DataFrame:
    source = F.col(lookup.columns[0])["source"]
    return df.join(lookup, F.col("key.source").eqNullSafe(source), "left")


def _compute_source_demands(
    sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source's schedule, the cumulative ``areas`` under it, and its token target."""
    raw_weights = F.coalesce(
        F.col("weights").cast("array<double>"), F.array(F.lit(0.0))
    )
    is_valid = F.forall(raw_weights, lambda weight: weight.between(0, 1e300)) & (
        F.size(raw_weights) > 0
    )
    weights = (
        F.when(
            is_valid & (F.size(raw_weights) == 1), F.concat(raw_weights, raw_weights)
        )
        .when(is_valid, raw_weights)
        .otherwise(F.raise_error("a schedule needs finite weights of at least 0"))
    )
    source_schedules = schedules.groupBy(F.col("source").alias("scheduled")).agg(
        F.when(F.count("*") == 1, F.first("weights"))
        .otherwise(F.raise_error("a source has more than one schedule"))
        .alias("weights")
    )
    sources = (
        sizes.join(
            source_schedules, F.col("source").eqNullSafe(F.col("scheduled")), "left"
        )
        .withColumn("weights", weights)
        .withColumn("areas", _cumulative_areas(F.col("weights")))
    )
    target = _capped_share(
        budget, F.element_at("areas", -1), F.col("size") * max_epochs
    )
    return sources.select(
        "source",
        "size",
        "weights",
        "areas",
        (F.sum("size").over(Window.orderBy("source")) - F.col("size")).alias(
            "size_before"
        ),
        target.alias("target"),
    )


def _cumulative_areas(weights: Column) -> Column:
    """Integrate a schedule up to each of its points using the trapezoid rule."""
    n_segments = F.size(weights) - 1

    def append_area(acc: Column, end: Column) -> Column:
        area = (F.get(weights, end - 1) + F.get(weights, end)) / (2 * n_segments)
        return F.array_append(acc, F.element_at(acc, -1) + area)

    return F.aggregate(
        F.sequence(F.lit(1), n_segments), F.array(F.lit(0.0)), append_area
    )


def _capped_share(budget: float, weight: Column, cap: Column) -> Column:
    """Allocate the budget by weight, redistributing any excess over a source's cap (water-filling).

    Sources saturate in ascending order of cap / weight. Assuming the first k are saturated gives a
    rate per unit weight for the rest, and the maximum over all k is the correct rate.
    """
    saturation_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reverse_window = Window.orderBy(
        F.try_divide(cap, weight).desc_nulls_first(), F.desc("source")
    )
    remaining_budget = F.lit(float(budget)) - (F.sum(cap).over(saturation_window) - cap)
    rate = F.max(
        F.try_divide(remaining_budget, F.sum(weight).over(reverse_window))
    ).over(full_window)
    return F.least(cap.cast("double"), F.coalesce(rate, F.lit(0.0)) * weight)


def _with_curve(
    samples: DataFrame, demands: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add the demand ``curve`` of each sample's source, a struct with ``weights`` and ``areas``.

    Sources with the same schedule stay in constant proportion, so they share a curve.
    """
    by_schedule = demands.filter("demand.target > 0").groupBy("demand.weights")
    schedule_targets = by_schedule.agg(
        F.sort_array(F.collect_list("demand.target")).alias("targets")
    )
    # Sum in a fixed order so that floating-point rounding does not depend on partitioning.
    total = F.aggregate("targets", F.lit(0.0), lambda acc, target: acc + target)
    totals = (
        sorted(schedule_targets.select("weights", total).collect())
        if settings.normalize
        else []
    )
    if not totals:
        return samples.withColumn("curve", F.col("demand"))
    schedules, targets = zip(*totals)
    fitted = pa.table(
        {"schedule": schedules, "weights": list(_fit_mix_shares(schedules, targets))}
    )
    curves = samples.sparkSession.createDataFrame(fitted).select(
        "schedule",
        F.struct("weights", _cumulative_areas(F.col("weights")).alias("areas")).alias(
            "curve"
        ),
    )
    curve_lookup = prepare_join_side(
        curves, 24 * F.size("curve.weights"), settings.broadcast_bytes
    )
    return samples.join(
        curve_lookup, F.col("demand.weights") == F.col("schedule"), "left"
    )


def _fit_mix_shares(
    schedules: Sequence[Sequence[float]], targets: Sequence[float]
) -> np.ndarray:
    """Fit each schedule's share of the mix at evenly spaced positions, summing to 1 at each.

    Uses iterative proportional fitting. Normalizing each position moves the integrals away from the
    targets, so rescaling and normalizing alternate until both constraints hold.
    """
    max_segments = max(map(len, schedules)) - 1
    n_segments = max_segments * math.ceil(_SHARE_SEGMENTS / max_segments)
    grid = np.arange(n_segments + 1)
    shares = np.array(
        [np.interp(grid, np.linspace(0, n_segments, len(s)), s) for s in schedules]
    )
    target_shares = np.divide(targets, sum(targets))
    scales = target_shares / np.trapezoid(shares, dx=1 / n_segments)
    for _ in range(_FITTING_PASSES):
        shares *= scales[:, None]
        totals = shares.sum(axis=0)
        shares /= np.where(totals > 0, totals, 1)
        scales = target_shares / np.trapezoid(shares, dx=1 / n_segments)
        if np.ptp(scales) < _FITTING_TOLERANCE:
            break
    return shares


def _with_position(samples: DataFrame, token_offset: Column) -> DataFrame:
    """Replace each sample's ``curve`` with the ``position`` where demand reaches ``token_offset``.

    The demand is the area under the curve, scaled to end at the source's target.
    """
    target_fraction = F.try_divide(token_offset, F.col("demand.target"))
    weights = F.col("curve.weights")
    areas = F.col("curve.areas")
    area = F.col("area")
    segment = F.col("segment")
    n_segments = F.size(weights) - 1
    w0 = F.get(weights, segment)
    w1 = F.get(weights, segment + 1)
    residual = (area - F.get(areas, segment)) * n_segments
    # Solve w0 * x + (w1 - w0) * x**2 / 2 = residual, in a form that also holds when w1 = w0.
    weight_at_root = F.sqrt(F.greatest(w0 * w0 + 2 * (w1 - w0) * residual, F.lit(0.0)))
    position = (segment + 2 * residual / (w0 + weight_at_root)) / n_segments
    return (
        samples.withColumn("area", target_fraction * F.element_at(areas, -1))
        .withColumn("segment", _last_index_below(areas, area))
        .withColumn("position", F.when(area.isNotNull(), position))
        .drop("curve", "area", "segment")
    )


def _last_index_below(sorted_array: Column, value: Column) -> Column:
    """Binary search for the index of the last element below ``value``, or 0 if there is none."""

    def advance(index: Column, exponent: Column) -> Column:
        candidate = index + F.pow(2, exponent).cast("int")
        return F.when(F.get(sorted_array, candidate) < value, candidate).otherwise(
            index
        )

    max_exponent = F.log2(F.size(sorted_array)).cast("int")
    return F.aggregate(F.sequence(max_exponent, F.lit(0)), F.lit(0), advance)

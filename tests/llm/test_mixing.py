import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import corpus_pipeline
from ebbwatch.llm import queries
from ebbwatch.llm.mixing import (
    MixSettings,
    assign_schedules_round_robin,
    training_order,
    with_positions,
)
from ebbwatch.llm.words import word_count
from tests.building import make_df
from tests.comparing import collect_dicts, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_passthrough_columns_preserved,
    make_documents_df,
    edge_case_rows,
    split,
    with_passthrough_columns,
)

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, tokens bigint"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def compute_expected_targets(sizes, weights):
    """Compute per-source targets by iteratively capping them and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        remaining_budget, total_weight = (
            sum(sizes.values()) - sum(capped.values()),
            sum(uncapped.values()) or 1,
        )
        targets = {
            source: remaining_budget * weight / total_weight
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_near_targets(result, weights):
    by_source = defaultdict(list)
    for row in result:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes, weights).items():
        source_rows = by_source[source]
        assert all(row["source_size"] == sizes[source] for row in source_rows)
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert all(row["taken"] <= 3 * row["size"] for row in source_rows)
        abs_error = abs(sum(row["taken"] for row in source_rows) - target)
        assert abs_error <= max(row["size"] for row in source_rows) / 2 + 1e-6


def with_sampled_size(positions_df):
    return positions_df.withColumn("taken", F.col("size") * F.size("positions"))


def test_targets_are_capped_and_excess_is_redistributed(spark, as_if_large):
    rng = random.Random(2)
    counts = {
        "hot": 3000,
        "mid": 330,
        "small": 20,
        "zero": 50,
        "unlisted": 50,
        None: 400,
    }
    sources = list(Counter(counts).elements())
    rows = [(n, source, rng.randrange(200)) for n, source in enumerate(sources)]
    rows += [(-1, "void", None), (-2, "void", 0)]
    schedules = {
        "hot": [2, 0],
        "mid": [2],
        "small": [0, 6, 0],
        "zero": [0],
        None: [3],
        "void": [5],
    }
    positions_df = with_positions(
        make_df(SIZED_DOCUMENT_SCHEMA, rows),
        make_df(SCHEDULE_SCHEMA, list(schedules.items())),
        F.col("tokens"),
    )
    weights = {
        "hot": 1,
        "mid": 2,
        "small": 3,
        "zero": 0,
        "unlisted": 0,
        None: 3,
        "void": 5,
    }
    assert_near_targets(collect_dicts(with_sampled_size(positions_df)), weights)


def test_training_order_follows_schedules_regardless_of_partitioning(spark, configure):
    schedules = {"early": [4, 0], "steady": [2], "late": [0, 0, 8]}
    docs = make_df(
        SIZED_DOCUMENT_SCHEMA, [(n, list(schedules)[n % 3], 10) for n in range(1500)]
    )

    def collect_samples(df):
        schedules_df = make_df(SCHEDULE_SCHEMA, list(schedules.items()))
        positions_df = with_positions(
            df, schedules_df, F.col("tokens"), MixSettings(budget=2)
        )
        return collect_dicts(training_order(positions_df))

    samples = collect_samples(docs)
    assert [sample["position"] for sample in samples] == sorted(
        sample["position"] for sample in samples
    )
    cdf_by_source = {
        "early": lambda t: 2 * t - t * t,
        "steady": lambda t: t,
        "late": lambda t: (2 * t - 1) ** 2,
    }
    for source, cdf in cdf_by_source.items():
        source_samples = [sample for sample in samples if sample["source"] == source]
        assert [sample["epoch"] for sample in source_samples] == [0] * 500 + [1] * 500
        cdf_values = [cdf(sample["position"]) for sample in source_samples]
        assert cdf_values == pytest.approx((np.arange(1000) + 0.5) / 1000)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_samples(docs.repartition(5)) == samples


def test_handles_edge_case_rows(spark):
    docs = with_passthrough_columns(
        make_df(DOCUMENT_SCHEMA, edge_case_rows()), "size", "weights", "position"
    )
    schedules_df = assign_schedules_round_robin(docs, queries.CURRICULUM)
    positions_df = with_positions(docs, schedules_df, word_count("text"))
    result = collect_dicts(with_sampled_size(positions_df))
    assert all(row["size"] == len(split(row["text"])) for row in result)
    assert len(result) == len(edge_case_rows())
    assert_near_targets(result, {"news": 1, "web": 2, None: 3})
    assert_passthrough_columns_preserved(result, "weights", "position")
    assert training_order(positions_df).count() == sum(
        len(row["positions"]) for row in result
    )
    assert (
        with_positions(make_documents_df([]), schedules_df, word_count("text")).count()
        == 0
    )


@pytest.mark.parametrize("schedules", [[[1, -1]], [[]], [[1, None]], [[1], [2]]])
def test_rejects_invalid_schedules(spark, schedules):
    schedules_df = make_df(SCHEDULE_SCHEMA, [("web", weights) for weights in schedules])
    with pytest.raises(SparkRuntimeException, match="schedule"):
        with_positions(make_documents_df(["a b"]), schedules_df, word_count("text"))


def test_query_on_sample_data(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    result = collect_dicts(queries.source_mix(spark, sample_dir).join(docs, "doc_id"))
    assert len(result) == docs.count()
    assert all(row["size"] == len(split(row["text"])) for row in result)
    sources = collect_rows(docs.select("source").distinct())
    assert_near_targets(
        result, {source: n % 3 + 1 for n, (source,) in enumerate(sources)}
    )


def test_each_epoch_is_reshuffled(spark):
    docs = make_df(SIZED_DOCUMENT_SCHEMA, [(n, "web", 10) for n in range(60)])
    schedules_df = make_df(SCHEDULE_SCHEMA, [("web", [1])])
    positions_df = with_positions(
        docs, schedules_df, F.col("tokens"), MixSettings(budget=3)
    )
    ids = [sample["doc_id"] for sample in collect_dicts(training_order(positions_df))]
    epochs = {tuple(ids[start : start + 60]) for start in (0, 60, 120)}
    assert [sorted(epoch) for epoch in epochs] == [list(range(60))] * 3


def test_difficulty_orders_each_epoch_without_affecting_sampling(spark, as_if_large):
    rng = random.Random(3)
    rows = [
        (n % 150 or None, "ab"[n % 2], rng.randrange(1, 90), n % 7) for n in range(300)
    ]
    docs = make_df(f"{SIZED_DOCUMENT_SCHEMA}, level int", rows + rows[:40])
    schedules_df = make_df(SCHEDULE_SCHEMA, [("a", [2, 0]), ("b", [1, 5])])
    curriculum_df = with_positions(
        docs, schedules_df, F.col("tokens"), difficulty=F.col("level")
    )
    samples = collect_dicts(training_order(curriculum_df))
    assert all(0 < sample["position"] < 1 for sample in samples)
    for source, epochs in {"a": 1, "b": 2}.items():
        epoch_levels = [
            (sample["epoch"], sample["level"])
            for sample in samples
            if sample["source"] == source
        ]
        assert epoch_levels == sorted(epoch_levels)
        assert len(set(epoch_levels)) == 7 * epochs
    shuffled_df = with_positions(docs, schedules_df, F.col("tokens"))
    columns = [*docs.columns, "taken"]
    assert collect_rows(with_sampled_size(curriculum_df), *columns) == collect_rows(
        with_sampled_size(shuffled_df), *columns
    )


def test_query_derives_steps_and_token_offsets_from_training_order(spark, tmp_path):
    texts = [
        "a " * 4,
        "a " * 4,
        "word " * 8,
        "lengthy " * 2,
        "a " * 4,
        "lengthy " * 2,
        "a " * 24,
    ]
    rows = list(zip(range(8), [*texts, ""], "aabbbbcc"))
    make_df(DOCUMENT_SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))
    mix_df = queries.source_mix(spark, str(tmp_path))
    sampled_rows = collect_rows(
        mix_df.filter("taken > 0"), "first_step", "first_token", "source_size", "taken"
    )
    assert sampled_rows == [
        (0, 0, 16, 4),
        (1, 4, 8, 4),
        (2, 8, 16, 8),
        (3, 16, 24, 24),
        (4, 40, 8, 4),
        (5, 44, 16, 2),
        (6, 46, 16, 2),
    ]
    assert collect_rows(mix_df.filter("taken = 0"), "doc_id", "first_step") == [
        (7, None)
    ]


def test_with_positions_shuffles_text_column_once(spark, as_if_large, tmp_path, capsys):
    make_documents_df(["a b", "c"]).write.parquet(str(tmp_path / "documents.parquet"))
    docs = queries.read_table(spark, str(tmp_path), "documents")
    size = word_count("text")
    with_positions(
        docs, make_df(SCHEDULE_SCHEMA, [("web", [1])]), size, difficulty=size / 2
    ).explain()
    plan_above_scan, text_scan, *_ = capsys.readouterr().out.split("FileScan")
    assert "text#" in text_scan.splitlines()[0]
    assert plan_above_scan.count("Exchange") == 1


def test_query_position_matches_cumulative_token_fraction(spark, tmp_path):
    docs = make_df(
        DOCUMENT_SCHEMA, [(n, "some words", "abb"[n % 3]) for n in range(900)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    mix_df = queries.source_mix(spark, str(tmp_path))
    token_offsets, positions, ids = zip(
        *collect_rows(mix_df, "first_token", "first_position", "doc_id")
    )
    assert positions == pytest.approx((np.array(token_offsets) + 1) / 1800, abs=1 / 900)
    pipeline_samples = collect_dicts(
        corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    )
    assert tuple(sample["doc_id"] for sample in pipeline_samples) == ids


def collect_training_order(docs, schedules, **settings):
    schedules_df = make_df(SCHEDULE_SCHEMA, list(schedules.items()))
    mix_settings = MixSettings(normalize=True, **settings)
    return collect_dicts(
        training_order(
            with_positions(docs, schedules_df, F.col("tokens"), mix_settings)
        )
    )


def test_normalized_schedules_track_token_progress_and_preserve_targets(
    spark, as_if_large
):
    schedules = {
        "early": [8, 0],
        "steady": [2],
        "capped": [2],
        "late": [0, 0, 8],
        "unused": [0],
    }
    counts = {"early": 300, "steady": 300, "capped": 20, "late": 300, "unused": 100}
    docs = make_df(
        SIZED_DOCUMENT_SCHEMA,
        [(n, source, 10) for n, source in enumerate(Counter(counts).elements())],
    )
    samples = collect_training_order(docs, schedules)
    sources = [sample["source"] for sample in samples]
    assert Counter(sources) == {"early": 480, "steady": 240, "capped": 60, "late": 240}
    assert 510 <= sources.index("late") < 530
    expected_positions = (np.arange(1020) + 0.5) / 1020
    assert [sample["position"] for sample in samples] == pytest.approx(
        expected_positions, abs=2 / 1020
    )
    assert (
        collect_training_order(docs.repartition(5), schedules, broadcast_bytes=0)
        == samples
    )


def test_targets_are_preserved_when_normalized_schedules_are_infeasible(spark):
    docs = make_df(SIZED_DOCUMENT_SCHEMA, [(n, "ab"[n % 2], 10) for n in range(100)])
    samples = collect_training_order(
        docs, {"a": [0, 0, 1, 1, 0], "b": [0, 0, 0, 0, 36]}
    )
    assert [sample["source"] for sample in samples] == ["a"] * 10 + ["b"] * 90
    assert all(
        {"a": 0.25, "b": 0.75}[sample["source"]] < sample["position"] < 1
        for sample in samples
    )


@pytest.mark.parametrize("target, count, normalize", [(54, 5, False), (58, 6, True)])
def test_scheduled_tokens_at_each_position_match_cumulative_tokens(
    spark, target, count, normalize
):
    docs = make_df(SIZED_DOCUMENT_SCHEMA, [(n, "ab"[n % 2], 10) for n in range(8)])
    schedules_df = make_df(SCHEDULE_SCHEMA, [("a", [2, 0]), ("b", [0, 2])])
    settings = MixSettings(budget=target / 40, normalize=normalize)
    samples = collect_dicts(
        training_order(with_positions(docs, schedules_df, F.col("tokens"), settings))
    )
    for source, cdf in {"a": lambda t: 2 * t - t * t, "b": lambda t: t * t}.items():
        scheduled_tokens = [
            target * cdf(sample["position"])
            for sample in samples
            if sample["source"] == source
        ]
        assert scheduled_tokens == pytest.approx(10 * np.arange(count) + 5)


def test_samples_beyond_target_stay_ordered_at_end_of_schedule(spark):
    rows = [(0, "web", 100, 0)] + [(n, "web", 1, 20 - n) for n in range(1, 11)]
    docs = make_df(f"{SIZED_DOCUMENT_SCHEMA}, level int", rows)
    schedules_df = make_df(SCHEDULE_SCHEMA, [("web", [4, 0, 0])])
    settings = MixSettings(budget=0.8)
    level = F.col("level")
    positions_df = with_positions(
        docs, schedules_df, F.col("tokens"), settings, difficulty=level
    )
    samples = collect_dicts(training_order(positions_df))
    first_offset, *overflow_offsets = [
        88 * (1 - (1 - 2 * sample["position"]) ** 2) for sample in samples
    ]
    assert first_offset == pytest.approx(50)
    assert len(overflow_offsets) > 1 and all(
        87 < offset < 88 for offset in overflow_offsets
    )
    assert all(sample["position"] < 0.5 for sample in samples)
    assert [sample["level"] for sample in samples] == sorted(
        sample["level"] for sample in samples
    )

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ebbwatch.llm import queries
from ebbwatch.llm.prefix_sums import PrefixSums
from ebbwatch.llm.sharding import record_bytes, with_shards, write_shards
from tests.building import make_df
from tests.comparing import sort_rows, collect_dicts, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_passthrough_columns_preserved,
    make_documents_df,
    edge_case_rows,
    get_executed_plan,
    with_passthrough_columns,
)


def shard_by_doc_id(docs, n_shards):
    return with_shards(docs, n_shards, [F.col("doc_id")], record_bytes("text"))


def compute_expected_shards(rows, n_shards):
    doc_sizes = sort_rows(
        (doc_id, len((text or "").encode()) + 16) for doc_id, text, _ in rows
    )
    total_bytes = sum(size for _, size in doc_sizes)
    byte_offset = 0
    row_counts = Counter()
    for doc_id, size in doc_sizes:
        shard = (2 * byte_offset + size) * n_shards // (2 * total_bytes)
        yield doc_id, size, shard, row_counts[shard]
        row_counts[shard] += 1
        byte_offset += size


@pytest.mark.parametrize("shards", [1, 7, 5000])
def test_shard_assignments_match_sequential_prefix_sum(spark, as_if_large, shards):
    rng = random.Random(shards)
    ids = [rng.choice([None, 5, rng.randrange(10**12)]) for _ in range(2000)]
    rows = edge_case_rows() + [
        (doc_id, "é" * rng.randrange(900), "web") for doc_id in ids
    ]
    result = collect_dicts(
        shard_by_doc_id(
            with_passthrough_columns(make_df(DOCUMENT_SCHEMA, rows), "size", "slot"),
            shards,
        )
    )
    assignments = [
        (row["doc_id"], row["size"], row["shard"], row["slot"]) for row in result
    ]
    assert sort_rows(assignments) == sort_rows(compute_expected_shards(rows, shards))
    assert_passthrough_columns_preserved(result)


def test_handles_empty_input_and_null_sizes(spark):
    assert shard_by_doc_id(make_documents_df([]), 3).count() == 0
    null_size_df = with_shards(
        make_documents_df("ab"), 3, [F.col("doc_id")], F.lit(None)
    )
    assert collect_rows(null_size_df, "size", "shard", "slot") == [(0, 0, 0), (0, 0, 1)]
    with pytest.raises(ValueError, match="shards must be"):
        shard_by_doc_id(make_documents_df([]), 0)


def test_plan_has_one_shuffle_and_no_python_udfs(spark, as_if_large):
    plan = get_executed_plan(shard_by_doc_id(make_documents_df("x" * 500), 4))
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 1
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "SinglePartition")
    )


def test_skewed_key_is_spread_across_partitions(spark, as_if_large):
    skewed_df = spark.range(24_000).withColumn(
        "group", F.greatest(F.col("id"), F.lit(8000))
    )
    prefix_sums_df = PrefixSums(
        skewed_df, [F.col("group"), F.col("id")], F.lit(1), 1000
    ).summed_rows("sums")
    partition_sizes = collect_rows(
        prefix_sums_df.groupBy(F.spark_partition_id().alias("task")).count(), "count"
    )
    assert len(partition_sizes) == 24 and partition_sizes[-1] < (2000,)


def test_shard_files_contain_consecutive_slots(spark, tmp_path):
    write_shards(
        shard_by_doc_id(make_documents_df("x" * 600), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(200))


def test_query_on_sample_data(spark, sample_dir):
    texts = dict(
        collect_rows(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    result = collect_dicts(
        queries.shard_assignment(spark, sample_dir).orderBy("shard", "slot")
    )
    shard_sizes, row_counts = Counter(), Counter()
    for row in result:
        text = texts.pop(row["doc_id"]).encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        assert (row["law"], row["slot"], row["grown_shard"]) == (
            "bytes",
            row_counts[row["shard"]],
            None,
        )
        row_counts[row["shard"]] += 1
        shard_sizes[row["shard"]] += row["size"]
    max_record_size = max(row["size"] for row in result)
    assert not texts and set(shard_sizes) == set(range(40))
    assert all(
        abs(size - shard_sizes.total() / 40) <= max_record_size
        for size in shard_sizes.values()
    )

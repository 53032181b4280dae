"""Verify the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from ebbwatch.operators.events import dump_lines_to_bronze
from ebbwatch.operators.joins import skew_join
from ebbwatch.operators.watchlist import Watchlist
from ebbwatch.plans import dashboard, quality, signals
from ebbwatch.plans.inputs import Inputs
from ebbwatch.sources import scratch
from ebbwatch.sources.id_blocks import anti_join_by_id
from tests.comparing import collect_rows


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def small_partitions(configure, as_if_large):
    """Lower the AQE thresholds so a partition with a few thousand rows counts as skewed."""
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


@pytest.fixture
def skewed_events(spark):
    repo_name = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).cast("string")
    )
    return spark.range(0, 90_000, numPartitions=8).withColumn("repo_name", repo_name)


def test_weekly_features_prune_columns_and_aggregate_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(Inputs(spark, sample_dir).weekly())
    assert "struct<type:string,repo:struct<name:string>,created_at:string>" in plan
    assert "PushedFilters: [In(type" in plan
    assert plan.count("Exchange hashpartitioning") <= 2
    assert plan.rindex("Exchange hashpartitioning") < plan.index("partial_sum")
    assert plan.index("partial_sum") < plan.index("BroadcastHashJoin")
    assert plan.count("try_cast(") == 1
    assert "Python" not in plan


def test_large_watchlist_is_joined_after_aggregation(
    spark, sample_dir, plan_of, as_if_large
):
    plan = plan_of(Inputs(spark, sample_dir).weekly())
    assert "Broadcast" not in plan
    assert plan.index("SortMergeJoin") < plan.index("partial_sum")


def test_payloads_are_extracted_after_watchlist_filter(spark, sample_dir, plan_of):
    inputs = Inputs(spark, sample_dir)
    plan = plan_of(dump_lines_to_bronze(inputs.read("archive_lines"), inputs.watchlist))
    assert plan.rindex("StructField(payload") < plan.index("BroadcastHashJoin")


def test_message_json_is_parsed_once(spark, sample_dir, plan_of):
    assert (
        plan_of(quality.approx_arrival_lag(spark, sample_dir)).count("from_json(Struct")
        == 1
    )


def test_latest_events_uses_top_k_and_prunes_payload(spark, sample_dir, plan_of):
    plan = plan_of(dashboard.latest_events(spark, sample_dir))
    assert "TakeOrderedAndProject(limit=50" in plan
    assert "Exchange" not in plan and "payload" not in plan


def test_recent_activity_pushes_down_time_filter(spark, sample_dir, plan_of):
    plan = plan_of(signals.recent_activity(spark, sample_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(created_at", plan)


def test_watchlist_join_splits_skewed_partition(
    spark, skewed_events, small_partitions, plan_of
):
    watchlist = Watchlist(
        spark.range(4000).select(F.col("id").cast("string").alias("line"))
    )
    totals_df = watchlist.keep(skewed_events).groupBy("repo_name").sum("id")
    assert len(totals_df.collect()) == 4000
    assert "skew=true" in plan_of(totals_df)


def test_skew_join_splits_hot_key_between_aggregations(
    skewed_events, small_partitions, plan_of
):
    min_ids_df = skewed_events.groupBy("repo_name").agg(F.min("id").alias("first"))
    joined_df = skew_join(skewed_events, min_ids_df, ["repo_name"], "inner")
    id_ranges_df = joined_df.groupBy("repo_name").agg(
        F.max(F.col("id") - F.col("first"))
    )
    assert len(id_ranges_df.collect()) == 5000
    assert "skew=true" in plan_of(id_ranges_df)


@pytest.mark.parametrize("budget, is_broadcast", [(10_000, True), (100, False)])
def test_anti_join_respects_broadcast_threshold(
    spark, plan_of, as_if_large, budget, is_broadcast
):
    unmatched_df = anti_join_by_id(
        spark.range(95, 103), lambda _: spark.range(100), broadcast_bytes=budget
    )
    assert ("BroadcastExchange" in plan_of(unmatched_df)) == is_broadcast
    assert collect_rows(unmatched_df) == [(100,), (101,), (102,)]

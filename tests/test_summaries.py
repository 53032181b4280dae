"""Verify that approximate distinct counts and quantiles are within tolerance of exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ebbwatch.operators import summaries
from ebbwatch.plans import community, dashboard, inputs_sql, quality
from tests.comparing import collect_rows, sql_rows


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_percentiles(values, estimates, relative_error):
    values = sorted(values)
    for quantile, estimate in estimates.items():
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = relative_error * len(values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
        )


def test_approx_distinct_actors_within_tolerance(spark, data_dir):
    logins_by_group = defaultdict(set)
    for repo, week, login in sql_rows(
        data_dir,
        f"""SELECT repo_name, {inputs_sql.WEEK}, actor_login FROM ({inputs_sql.COUNTED_EVENTS})
            WHERE actor_login IS NOT NULL""",
    ):
        for group in [("repo", repo), ("week", str(week.date())), ("all", "all")]:
            logins_by_group[group].add(login)
    estimates = collect_rows(community.approx_distinct_actors(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(logins_by_group)
    for grain, key, actor_count in estimates:
        assert actor_count == pytest.approx(
            len(logins_by_group[grain, key]), rel=0.03, abs=1
        )


def test_approx_activity_quantiles_within_tolerance(spark, data_dir):
    scores_by_week = defaultdict(list)
    for _, week, *_, score, _ in sql_rows(data_dir, inputs_sql.WEEKLY_FEATURES):
        scores_by_week[week].append(score)
    rows = collect_rows(dashboard.approx_activity_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (week, len(scores_by_week[week])) for week in sorted(scores_by_week)
    ]
    for week, _, *estimates in rows:
        assert_percentiles(
            scores_by_week[week], dict(zip([0.1, 0.5, 0.9, 0.99], estimates)), 0.001
        )


def test_approx_arrival_lag_within_tolerance(spark, data_dir):
    lags_by_day = defaultdict(list)
    timestamps_sql = (
        f"SELECT arrived_at, event_ts FROM ({inputs_sql.DEDUPLICATED_MESSAGES})"
    )
    for arrived_at, event_ts in sql_rows(
        data_dir, f"{timestamps_sql} WHERE event_ts IS NOT NULL"
    ):
        lags_by_day[arrived_at.date()].append(
            (arrived_at - event_ts) // timedelta(seconds=1)
        )
    rows = collect_rows(quality.approx_arrival_lag(spark, data_dir))
    assert [row[0] for row in rows] == sorted(lags_by_day)
    for day, count, *estimates, max_lag in rows:
        assert (count, max_lag) == (len(lags_by_day[day]), max(lags_by_day[day]))
        assert_percentiles(
            lags_by_day[day], dict(zip([0.5, 0.9, 0.99], estimates)), 0.001
        )


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    def build_sketch(num_actors):
        events_df = spark.range(num_actors).select(
            F.lit("acme/api").alias("repo_name"),
            F.timestamp_seconds(F.lit(0)).alias("event_ts"),
            F.col("id").cast("string").alias("actor_login"),
        )
        return summaries.actor_sketches(events_df)

    sketch_df = build_sketch(500_000)
    assert (
        len(sketch_df.first().actors)
        == len(build_sketch(5_000).first().actors)
        < 17_000
    )
    assert summaries.estimate_community_sizes(
        sketch_df
    ).first().actors == pytest.approx(500_000, rel=0.03)

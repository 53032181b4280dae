"""Test the risk model for holdout accuracy, data leakage and handling of insufficient data."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ebbwatch.functions.times import as_utc
from ebbwatch.jobs import modelling
from ebbwatch.jobs.alerts import generate_alerts
from ebbwatch.operators.weekly import calendar_features, weekly_counts
from ebbwatch.plans import inputs_sql, risk, risk_sql
from ebbwatch.plans.inputs import Inputs
from ebbwatch.risk import drift, forecast, metrics, scores, validation
from ebbwatch.risk.labels import filter_labelled, with_labels
from ebbwatch.risk.model import (
    ModelSettings,
    RiskModel,
    aggregate_examples,
    fit,
    label_counts,
    train,
)
from ebbwatch.schemas import (
    FEATURES,
    PUSH,
    RAW_EVENTS_SCHEMA,
    STAR,
    WEEK_KEY,
    WEEKLY_SCHEMA,
)
from ebbwatch.sources.scratch import materialize
from tests.building import FLAT_EVENTS_SCHEMA, utc_datetime, make_df, make_watchlist
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    collect_rows,
    sql_rows,
)

FIRST_WEEK = utc_datetime("2024-09-02")
MODEL_QUERIES = {
    risk.train_risk_model: 0,
    risk.score_repos: 0,
    risk.risk_holdout: 0,
    risk.risk_calibration: 0,
    risk.risk_cross_validation: 0,
    risk.risk_backtest: 0,
    risk.risk_alert_job: 0,
    risk.risk_alert_reasons: 0,
    risk.stream_risk_scoring: 0,
    risk.activity_forecast: 0,
    risk.risk_feature_importance: len(FEATURES),
    risk.risk_threshold_choice: len(metrics.THRESHOLD_PERCENTS),
    risk.risk_model_tuning: len(validation.CANDIDATE_SETTINGS),
}


def to_pandas(df):
    return pd.DataFrame(collect_dicts(df))


def auc(scored_pdf):
    is_positive = scored_pdf.label == 1
    u_statistic = (
        scored_pdf.risk.rank()[is_positive].sum()
        - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    return u_statistic / is_positive.sum() / (~is_positive).sum()


def f1(tp, predicted_positives, actual_positives):
    return 2 * tp / (predicted_positives + actual_positives)


def assert_f1_beats_baseline(scored_pdf):
    tp = (scored_pdf.flagged & (scored_pdf.label == 1)).sum()
    positives = scored_pdf.label.sum()
    assert (
        scored_pdf.risk.between(0, 1).all()
        and (scored_pdf.flagged == (scored_pdf.risk >= 0.5)).all()
    )
    assert auc(scored_pdf) >= 0.85 and tp / positives >= 0.7
    assert f1(tp, scored_pdf.flagged.sum(), positives) > 1.5 * f1(
        positives, len(scored_pdf), positives
    )


def assert_confusion_f1_beats_baseline(confusion_pdf):
    tp, fp, fn, tn = (confusion_pdf[cell].sum() for cell in metrics.CONFUSION_CELLS)
    assert tp + fp + fn + tn == confusion_pdf.row_count.sum()
    assert f1(tp, tp + fp, tp + fn) > 1.5 * f1(tp + fn, tp + fp + fn + tn, tp + fn)


def assert_inactive_repos_score_higher(scored_pdf):
    is_inactive = scored_pdf.activity_score == 0
    assert (
        scored_pdf.risk[is_inactive].mean()
        >= scored_pdf.risk[~is_inactive].mean() + 0.25
    )


def make_events_df(pushes_by_repo):
    """Build synthetic events with the given weekly push counts and one star per repo per week."""
    return make_df(
        FLAT_EVENTS_SCHEMA,
        [
            (repo, event_type, FIRST_WEEK + timedelta(weeks=week), None)
            for repo, pushes in pushes_by_repo.items()
            for week, count in enumerate(pushes)
            for event_type in [STAR, *[PUSH] * count]
        ],
    )


def make_labeled_weeks_df(pushes_by_repo):
    return materialize(
        with_labels(calendar_features(weekly_counts(make_events_df(pushes_by_repo))))
    )


@pytest.fixture(scope="module")
def planted():
    """Return 26 weeks of push counts: 30 steady repos and 10 that decline to zero on staggered dates."""
    weeks = range(26)
    declining_repos = {
        f"fading/{n}": [min(6, max(0, 6 + n - week)) for week in weeks]
        for n in range(10)
    }
    return declining_repos | {
        f"steady/{n}": [4 + (n + week) % 3 for week in weeks] for n in range(30)
    }


@pytest.fixture(scope="module")
def planted_weeks(spark, planted):
    return make_labeled_weeks_df(planted)


def query_known_labels(data_dir):
    labels_sql = f"SELECT repo_name, week_start, label FROM ({risk_sql.WEEK_LABELS}) WHERE label >= 0"
    return sql_rows(data_dir, labels_sql)


@pytest.fixture(scope="module")
def sample_labels(sample_dir):
    return query_known_labels(sample_dir)


def filter_last_four_weeks(labels):
    start_week = max(week for _, week, _ in labels) - timedelta(weeks=3)
    return [row for row in labels if row[1] >= start_week]


def test_metric_formulas(spark):
    predictions = [(True, 1)] * 3 + [(True, 0)] * 2 + [(False, 1)] + [(False, 0)] * 4
    actual_metrics = metrics.overall_metrics(
        make_df("flagged boolean, label int", predictions)
    )
    assert actual_metrics == {
        "accuracy": 0.7,
        "precision": 0.6,
        "recall": 0.75,
        "f1": 6 / 9,
    }
    undefined_metrics = metrics.overall_metrics(
        make_df("flagged boolean, label int", [(False, 0)])
    )
    assert undefined_metrics == {
        "accuracy": 1.0,
        "precision": None,
        "recall": None,
        "f1": None,
    }


def test_calibration_compares_predicted_risk_with_observed_rate(spark):
    scored_df = make_df(
        "risk double, label int", [(0.0, 0), (0.05, 0), (0.9, 0), (1.0, 1)]
    )
    assert_same_rows(
        collect_rows(metrics.calibration(scored_df)),
        [(0.0, 0.1, 2, 0.025, 0.0), (0.9, 1.0, 2, 0.95, 0.5)],
    )


def test_top_risk_bin_has_higher_abandonment_rate_than_bottom_bin(
    spark, sample_dir, sample_labels
):
    bins_pdf = to_pandas(risk.risk_calibration(spark, sample_dir)).sort_values(
        "risk_from"
    )
    assert bins_pdf.row_count.sum() == len(filter_last_four_weeks(sample_labels))
    assert (
        bins_pdf.abandoned_share.iloc[0] < 0.1
        and bins_pdf.abandoned_share.iloc[-1] > 0.5
    )


def test_training_covers_every_labeled_row(spark, sample_dir, sample_labels):
    scored_df = risk.train_risk_model(spark, sample_dir)
    assert collect_rows(scored_df, *WEEK_KEY, "label") == sample_labels
    assert_f1_beats_baseline(to_pandas(scored_df))


def test_aggregating_duplicate_examples_preserves_risk_scores(spark, large_sample_dir):
    weeks_df = materialize(
        filter_labelled(with_labels(Inputs(spark, large_sample_dir).calendar()))
    )
    unaggregated_df = weeks_df.withColumn("count", F.lit(1))
    reference_model = fit(
        unaggregated_df,
        *unaggregated_df.agg(label_counts()).first()[0],
        ModelSettings(),
    )
    assert aggregate_examples(weeks_df).count() < 0.6 * weeks_df.count()
    assert_same_rows(
        collect_rows(train(weeks_df).score(weeks_df), *WEEK_KEY, "risk"),
        collect_rows(reference_model.score(weeks_df), *WEEK_KEY, "risk"),
    )


def test_holdout_scores_last_four_weeks_and_beats_baseline(
    spark, sample_dir, sample_labels
):
    scored_df = risk.risk_holdout(spark, sample_dir)
    assert collect_rows(scored_df, *WEEK_KEY, "label") == filter_last_four_weeks(
        sample_labels
    )
    assert_f1_beats_baseline(to_pandas(scored_df))


def flip_labels_from_week(weeks_df, week_number):
    start_week = as_utc(FIRST_WEEK + timedelta(weeks=week_number))
    label = F.when(F.col("week_start") >= start_week, 1 - F.col("label")).otherwise(
        F.col("label")
    )
    return weeks_df.withColumn("label", label)


def test_gap_and_holdout_labels_do_not_leak_into_training(planted_weeks):
    def score_holdout(weeks_df):
        return collect_rows(validation.holdout(weeks_df)[1], *WEEK_KEY, "risk")

    assert_same_rows(
        score_holdout(flip_labels_from_week(planted_weeks, 14)),
        score_holdout(planted_weeks),
    )
    assert score_holdout(flip_labels_from_week(planted_weeks, 13)) != score_holdout(
        planted_weeks
    )


def test_backtest_applies_four_week_label_delay(spark, planted_weeks):
    is_week_15 = F.col("week_start") == as_utc(FIRST_WEEK + timedelta(weeks=15))
    weeks_df = planted_weeks.where("label >= 0").withColumn(
        "label", is_week_15.cast("int")
    )
    backtest_df = validation.backtest(
        weeks_df, settings=ModelSettings(trees=2, balance=100.0)
    )
    assert [fp > 0 for _, fp in collect_rows(backtest_df, "week_start", "fp")] == [
        False,
        True,
        True,
        True,
    ]


def test_backtest_covers_last_four_weeks_and_beats_baseline(
    spark, sample_dir, sample_labels
):
    backtest_df = risk.risk_backtest(spark, sample_dir)
    counts = Counter(row[1:] for row in filter_last_four_weeks(sample_labels))
    assert collect_rows(backtest_df, "week_start", "row_count", "positives") == sorted(
        {
            (week, counts[week, 0] + counts[week, 1], counts[week, 1])
            for week, _ in counts
        }
    )
    assert_confusion_f1_beats_baseline(to_pandas(backtest_df))


def test_cross_validation_assigns_each_repo_to_one_fold(
    spark, sample_dir, sample_labels
):
    folds_pdf = to_pandas(risk.risk_cross_validation(spark, sample_dir))
    assert sorted(folds_pdf.fold) == [0, 1, 2, 3, 4]
    assert folds_pdf.repos.sum() == len({repo for repo, *_ in sample_labels})
    assert folds_pdf.row_count.sum() == len(sample_labels)
    assert (folds_pdf.tp + folds_pdf.fn).sum() == sum(
        label for *_, label in sample_labels
    )
    assert_confusion_f1_beats_baseline(folds_pdf)


def test_cross_validation_splits_five_repos_into_five_folds_without_leakage(spark):
    weeks_df = make_labeled_weeks_df(
        {f"steady/{n}": [1] * 5 for n in range(4)} | {"silent/0": [0] * 5}
    )
    folds_df = validation.cross_validate(weeks_df, settings=ModelSettings(trees=2))
    assert collect_rows(folds_df, "fold", "repos") == [(fold, 1) for fold in range(5)]
    assert collect_rows(folds_df.groupBy().sum("tp", "fn")) == [(0, 1)]


def test_tuning_matches_cross_validation_and_saves_best_model(
    spark, tmp_path, planted_weeks
):
    weak = ModelSettings(trees=1, depth=0)
    strong = ModelSettings(trees=3)
    tuning_df = modelling.tune_hyperparameters(
        planted_weeks, str(tmp_path), [weak, strong, strong]
    )
    assert collect_rows(tuning_df, "setting_no", "best") == [
        (1, False),
        (2, True),
        (3, False),
    ]
    folds_df = validation.cross_validate(planted_weeks, settings=strong)
    assert collect_rows(tuning_df.where("best"), "tp", "fp") == collect_rows(
        folds_df.groupBy().sum("tp", "fp")
    )
    assert RiskModel.load(spark, str(tmp_path)).trees.getNumTrees == 3


@pytest.mark.parametrize("min_precision, chosen", [(0.5, [30]), (0.7, [90]), (1.1, [])])
def test_threshold_maximizes_recall_subject_to_min_precision(
    spark, min_precision, chosen
):
    predictions = [(0.9, 1), (0.6, 0), (0.3, 1), *[(0.1, 0)] * 4, (0.1, 1)]
    thresholds_df = metrics.threshold_table(
        make_df("risk double, label int", predictions), min_precision
    )
    assert [
        percent
        for (percent,) in collect_rows(thresholds_df.where("chosen"), "threshold_pct")
    ] == chosen
    flagged_labels = {
        pct: [label for r, label in predictions if r >= pct / 100]
        for pct in range(5, 100, 5)
    }
    assert collect_rows(
        thresholds_df, "threshold_pct", "row_count", "positives", "tp", "fp"
    ) == [
        (percent, 8, 3, labels.count(1), labels.count(0))
        for percent, labels in flagged_labels.items()
    ]


def test_chosen_threshold_is_saved_with_model(spark, tmp_path, planted_weeks):
    [(percent,)] = collect_rows(
        modelling.choose_threshold(planted_weeks, str(tmp_path)).where("chosen"),
        "threshold_pct",
    )
    assert RiskModel.load(spark, str(tmp_path)).threshold == percent / 100


def test_saved_model_preserves_scores_and_can_be_overwritten(
    spark, tmp_path, planted_weeks
):
    for model in [
        replace(train(planted_weeks), threshold=0.2),
        RiskModel(None, constant=1.0),
    ]:
        model.save(spark, str(tmp_path))
        loaded_model = RiskModel.load(spark, str(tmp_path))
        assert collect_rows(loaded_model.score(planted_weeks)) == collect_rows(
            model.score(planted_weeks)
        )


@pytest.mark.parametrize(
    "pushes, expected", [([1] * 6, 0.0), ([0] * 6, 1.0), ([0] * 4, 0.0)]
)
def test_risk_is_constant_for_single_class_or_unlabeled_data(spark, pushes, expected):
    weeks_df = make_labeled_weeks_df({"acme/api": pushes})
    assert set(collect_rows(train(weeks_df).score(weeks_df), "risk")) == {(expected,)}


@pytest.mark.parametrize("capture", ["sample_dir", "odd_dir"])
def test_repos_are_ranked_by_risk_within_each_week(spark, request, capture):
    data_dir = request.getfixturevalue(capture)
    scored_df = risk.score_repos(spark, data_dir)
    calendar_rows = sql_rows(data_dir, inputs_sql.CALENDAR_FEATURES)
    actual_rows = collect_rows(scored_df, *WEEK_KEY, "activity_score", "momentum_delta")
    assert_same_rows(actual_rows, [(*row[:2], *row[-2:]) for row in calendar_rows])
    scored_pdf = to_pandas(scored_df).sort_values(
        ["risk", "repo_name"], ascending=[False, True]
    )
    assert (
        scored_pdf.risk_rank == scored_pdf.groupby("week_start").cumcount() + 1
    ).all()
    assert (
        scored_pdf.is_latest == (scored_pdf.week_start == scored_pdf.week_start.max())
    ).all()


def test_constant_features_have_zero_importance(spark, planted_weeks):
    ranking_pdf = to_pandas(
        scores.feature_ranking(spark, train(planted_weeks))
    ).set_index("feature")
    assert list(ranking_pdf.importance_rank) == list(range(1, 12))
    assert ranking_pdf.importance.is_monotonic_decreasing
    assert ranking_pdf.importance.sum() == pytest.approx(1)
    assert ranking_pdf.importance[["star_count", "fork_count", "pr_count"]].sum() == 0


def test_alert_is_attributed_to_declining_signal(planted_weeks):
    reasons_pdf = to_pandas(scores.alert_reasons(train(planted_weeks), planted_weeks))
    inactive_weeks = sorted(zip(reasons_pdf.repo_name, reasons_pdf.quiet_weeks))
    assert inactive_weeks == [(f"fading/{n}", 20 - n) for n in range(10)]
    assert (reasons_pdf.signal == "pushes").all() and (
        reasons_pdf.risk_drop > 0.5
    ).all()
    assert reasons_pdf.reason.str.startswith("pushes: 0 this week, usually").all()


def test_every_flagged_repo_has_alert_reason(planted_weeks):
    reasons_pdf = to_pandas(
        scores.alert_reasons(RiskModel(None, constant=1.0), planted_weeks)
    )
    assert len(reasons_pdf) == 40 and (reasons_pdf.signal == "overall activity").all()


def test_alert_job_ignores_future_events_and_overwrites_only_target_week(
    spark, tmp_path, planted
):
    empty_live_df = make_df(RAW_EVENTS_SCHEMA, [])
    watchlist = make_watchlist(*planted)

    def run_job(pushes_by_repo, week_offset, threshold=0.5):
        as_of = FIRST_WEEK + timedelta(weeks=week_offset, hours=5)
        output_paths = str(tmp_path / "model"), str(tmp_path / "alerts")
        sources = make_events_df(pushes_by_repo), empty_live_df, watchlist
        return collect_rows(
            generate_alerts(*sources, as_of, *output_paths, threshold),
            "repo_name",
            "risk",
        )

    assert_same_rows(
        run_job(planted, 20), run_job({repo: p[:20] for repo, p in planted.items()}, 20)
    )
    run_job(planted, 21, threshold=0.0)
    flagged_df = spark.read.parquet(str(tmp_path / "alerts")).where("flagged")
    assert collect_rows(flagged_df.groupBy("week_start").count()) == [
        (FIRST_WEEK + timedelta(weeks=19), 10),
        (FIRST_WEEK + timedelta(weeks=20), 40),
    ]


def test_alert_job_preserves_tuned_settings_and_threshold(
    spark, tmp_path, planted, planted_weeks
):
    model_path = str(tmp_path / "model")
    tuned_settings = ModelSettings(trees=3, depth=1)
    modelling.tune_hyperparameters(planted_weeks, model_path, [tuned_settings])
    modelling.choose_threshold(planted_weeks, model_path)
    threshold = RiskModel.load(spark, model_path).threshold
    sources = (
        make_events_df(planted),
        make_df(RAW_EVENTS_SCHEMA, []),
        make_watchlist(*planted),
    )
    generate_alerts(
        *sources, FIRST_WEEK + timedelta(weeks=20), model_path, str(tmp_path / "alerts")
    )
    model = RiskModel.load(spark, model_path)
    assert (model.settings, model.trees.getNumTrees, model.threshold) == (
        tuned_settings,
        3,
        threshold,
    )
    assert threshold != 0.5


def test_alert_status_transitions(spark):
    week = as_utc(utc_datetime("2025-03-03"))
    risks = {
        "raised": (0.3, 0.4),
        "ongoing": (0.4, 0.9),
        "cleared": (0.4, 0.3),
        "none": (0.0, 0.3),
    }
    history = [
        (name, week - timedelta(weeks=1 - n), repo_risks[n])
        for name, repo_risks in risks.items()
        for n in (0, 1)
    ]
    history += [("new and risky", week, 0.5), ("new and safe", week, 0.1)]
    scored_df = make_df(
        "repo_name string, week_start timestamp, risk double", history
    ).withColumns({"activity_score": F.lit(0), "momentum_delta": F.lit(0.0)})
    assert dict(
        collect_rows(scores.alert_changes(scored_df, week, 0.4), "repo_name", "alert")
    ) == {
        **{name: name for name in risks},
        "new and risky": "raised",
        "new and safe": "none",
    }


@pytest.mark.parametrize("capture", ["sample_dir", "odd_dir", "empty_dir"])
def test_weekly_refresh_scores_merged_features(spark, request, capture):
    data_dir = request.getfixturevalue(capture)
    report_df = risk.weekly_refresh_job(spark, data_dir)
    features_df = report_df.drop("previous_risk", "risk", "alert")
    assert_matches_sql(features_df, data_dir, risk_sql.FEATURES_AND_SIZES_AFTER_REFRESH)
    if capture == "sample_dir":
        scored_pdf = to_pandas(report_df)
        assert_inactive_repos_score_higher(scored_pdf)
        assert (
            scored_pdf.alert.isin(["raised", "ongoing"]) == (scored_pdf.risk >= 0.4)
        ).all()


def test_feature_drift_matches_hand_computed_values(spark):
    calendar_df = make_labeled_weeks_df(
        {"acme/api": [1, 3, 3, 0, 1, 9], "acme/web": [1, 3, 1, 0, 1, 2]}
    )
    drift_df = drift.feature_drift(calendar_df).where("feature = 'push_count'")
    assert [row[2:] for row in collect_rows(drift_df)] == [
        (2, 2, 0),
        (2, 0, 1),
        (2, 1, 0.5),
        (2, 5.5, 0.5),
    ]
    short_drift_df = drift.feature_drift(
        make_labeled_weeks_df({"acme/api": [1, 2]})
    ).where("feature = 'push_count'")
    assert [row[2:] for row in collect_rows(short_drift_df)] == [
        (None, 1, None),
        (None, 2, None),
    ]


def test_alert_reasons_report_values_below_baseline(spark, large_sample_dir):
    reasons_pdf = to_pandas(risk.risk_alert_reasons(spark, large_sample_dir))
    attributed_pdf = reasons_pdf[
        reasons_pdf.recent.notna() | (reasons_pdf.signal != "overall activity")
    ]
    assert (
        attributed_pdf.recent < attributed_pdf.usual_week
    ).all() and attributed_pdf.period.nunique() == 2


def test_activity_features_have_higher_importance_than_popularity_features(
    spark, sample_dir
):
    importances = dict(
        collect_rows(
            risk.risk_feature_importance(spark, sample_dir), "feature", "importance"
        )
    )
    activity_features = [
        "push_count",
        "pr_count",
        "issue_count",
        "push_count_4wk_avg",
        "activity_score",
    ]
    popularity_features = ["star_count", "star_count_4wk_avg", "fork_count"]
    assert sum(map(importances.get, activity_features)) > sum(
        map(importances.get, popularity_features)
    )


@pytest.mark.parametrize(
    "query, picked",
    [(risk.risk_model_tuning, "best"), (risk.risk_threshold_choice, "chosen")],
)
def test_selected_candidate_beats_all_positive_baseline(
    spark, sample_dir, query, picked
):
    [row] = query(spark, sample_dir).where(picked).collect()
    baseline_f1 = f1(row.positives, row.row_count, row.positives)
    assert f1(row.tp, row.tp + row.fp, row.positives) > baseline_f1


def test_stored_scores_meet_minimum_auc(spark, sample_dir, sample_labels):
    labels_pdf = pd.DataFrame(sample_labels, columns=[*WEEK_KEY, "label"])
    assert auc(to_pandas(risk.score_repos(spark, sample_dir)).merge(labels_pdf)) >= 0.8


def query_calendar_week(data_dir, events_sql, week):
    calendar_sql = inputs_sql.calendar(events_sql, f"TIMESTAMP '{week}'")
    return sql_rows(
        data_dir, f"FROM ({calendar_sql}) WHERE week_start = TIMESTAMP '{week}'"
    )


@pytest.mark.parametrize("capture", ["sample_dir", "odd_dir"])
def test_alerts_cover_last_complete_week_of_archive_and_live_events(
    spark, request, capture
):
    data_dir = request.getfixturevalue(capture)
    week_rows = query_calendar_week(
        data_dir, inputs_sql.union_with_archive(inputs_sql.LIVE_EVENTS), "2025-03-03"
    )
    alerts_df = risk.risk_alert_job(spark, data_dir)
    actual_rows = collect_rows(alerts_df, *WEEK_KEY, "activity_score", "momentum_delta")
    assert_same_rows(actual_rows, [(*row[:2], *row[-2:]) for row in week_rows])
    if capture == "sample_dir":
        assert_inactive_repos_score_higher(to_pandas(alerts_df))


@pytest.mark.parametrize("capture", ["sample_dir", "odd_dir"])
def test_streaming_scores_match_batch_scores(spark, request, capture):
    data_dir = request.getfixturevalue(capture)
    all_events_sql = inputs_sql.sql(
        f"""
        FROM history UNION ALL
        SELECT repo_name, type, event_ts, id FROM streamed ANTI JOIN history USING (id)
        WHERE {inputs_sql.IS_COUNTABLE}
        """,
        history=inputs_sql.union_with_archive(inputs_sql.LIVE_EVENTS),
        streamed=inputs_sql.DEDUPLICATED_MESSAGES,
    )
    model = train(materialize(with_labels(Inputs(spark, data_dir).calendar())))
    expected_df = model.score(
        make_df(
            WEEKLY_SCHEMA, query_calendar_week(data_dir, all_events_sql, "2025-03-10")
        )
    )
    actual_df = risk.stream_risk_scoring(spark, data_dir)
    assert_same_rows(
        collect_rows(actual_df), collect_rows(expected_df, *actual_df.columns)
    )


def test_forecast_beats_naive_baseline(spark, large_sample_dir):
    calendar_rows = sql_rows(large_sample_dir, inputs_sql.CALENDAR_FEATURES)
    activity_scores = {row[:2]: row[-2] for row in calendar_rows}
    origin_week = max(week for _, week in activity_scores) - timedelta(weeks=4)
    result_df = risk.activity_forecast(spark, large_sample_dir)
    assert collect_rows(result_df, *WEEK_KEY, "weeks_ahead", "actual") == [
        (repo, week, (week - origin_week).days // 7, actual)
        for (repo, week), actual in activity_scores.items()
        if week > origin_week
        and (repo, origin_week - timedelta(weeks=3)) in activity_scores
    ]
    result_pdf = to_pandas(result_df)
    naive = [activity_scores[repo, origin_week] for repo in result_pdf.repo_name]
    assert (result_pdf.forecast >= 0).all()
    assert (result_pdf.forecast - result_pdf.actual).abs().mean() < 0.9 * (
        naive - result_pdf.actual
    ).abs().mean()


def test_holdout_weeks_do_not_leak_into_forecast(planted, planted_weeks):
    train_df = make_labeled_weeks_df(
        {repo: pushes[:-4] for repo, pushes in planted.items()}
    )
    assert_same_rows(
        collect_rows(
            forecast.forecast_activity(planted_weeks, held_out=4), *WEEK_KEY, "forecast"
        ),
        collect_rows(forecast.forecast_activity(train_df), *WEEK_KEY, "forecast"),
    )


@pytest.mark.parametrize("level, weeks", [(3, 4), (3, 12), (0, 12)])
def test_constant_history_produces_constant_forecast(spark, level, weeks):
    result_pdf = to_pandas(
        forecast.forecast_activity(make_labeled_weeks_df({"acme/api": [level] * weeks}))
    )
    assert list(result_pdf.forecast) == pytest.approx([level] * 4, abs=0.01)


@pytest.mark.parametrize("weeks, learnt", [(4, 0), (5, 1), (7, 3), (12, 4)])
def test_forecast_falls_back_to_moving_average_only_for_untrained_horizons(
    spark, weeks, learnt
):
    growing_repos = {
        f"rising/{n}": [(n + 1) * (week + 1) for week in range(weeks)]
        for n in range(20)
    }
    result_df = forecast.forecast_activity(make_labeled_weeks_df(growing_repos)).where(
        "repo_name = 'rising/9'"
    )
    forecasts = [
        value for _, value in collect_rows(result_df, "weeks_ahead", "forecast")
    ]
    assert all(value > 10 * weeks for value in forecasts[:learnt])
    assert forecasts[learnt:] == [10 * (weeks - 1.5)] * (4 - learnt)


@pytest.mark.parametrize("query", MODEL_QUERIES, ids=lambda query: query.__name__)
def test_model_queries_on_empty_tables(spark, empty_dir, query):
    assert len(query(spark, empty_dir).collect()) == MODEL_QUERIES[query]


def test_evaluations_cover_expected_labels_on_edge_cases(spark, odd_dir):
    labels = query_known_labels(odd_dir)
    holdout_labels = filter_last_four_weeks(labels)
    assert (
        collect_rows(risk.train_risk_model(spark, odd_dir), *WEEK_KEY, "label")
        == labels
    )
    assert (
        collect_rows(risk.risk_holdout(spark, odd_dir), *WEEK_KEY, "label")
        == holdout_labels
    )
    assert to_pandas(risk.risk_cross_validation(spark, odd_dir)).row_count.sum() == len(
        labels
    )
    assert set(to_pandas(risk.risk_model_tuning(spark, odd_dir)).row_count) == {
        len(labels)
    }
    assert set(to_pandas(risk.risk_threshold_choice(spark, odd_dir)).row_count) == {
        len(holdout_labels)
    }
    for query in (risk.risk_backtest, risk.risk_calibration):
        assert to_pandas(query(spark, odd_dir)).row_count.sum() == len(holdout_labels)


def test_alert_reasons_match_flagged_repos_on_edge_cases(spark, odd_dir):
    flagged_df = risk.score_repos(spark, odd_dir).where("is_latest and flagged")
    reasons_df = risk.risk_alert_reasons(spark, odd_dir).where("reason_rank = 1")
    assert collect_rows(flagged_df)
    assert_same_rows(
        collect_rows(reasons_df, *WEEK_KEY, "risk"),
        collect_rows(flagged_df, *WEEK_KEY, "risk"),
    )

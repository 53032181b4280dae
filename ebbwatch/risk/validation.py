"""Model validation on held-out repos and weeks.

Labels look four weeks ahead, so adjacent weeks of a repo have overlapping label windows and a
random row split would leak labels. Data is split by repo, or by time with a gap.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.times import WEEK
from ebbwatch.risk.labels import filter_labelled
from ebbwatch.risk.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    positive_count,
    row_count,
    with_metrics,
)
from ebbwatch.risk.model import (
    DEFAULT_SETTINGS,
    ModelSettings,
    RiskModel,
    aggregate_examples,
    fit,
    label_counts,
    train,
)
from ebbwatch.schemas import SILENT_WEEKS
from ebbwatch.sources.scratch import materialize, materialize_with_metric

FOLDS = 5
TEST_WEEKS = 4
CANDIDATE_SETTINGS = (
    DEFAULT_SETTINGS,
    ModelSettings(balance=0.5),
    ModelSettings(depth=1),
    ModelSettings(trees=5, depth=3, balance=0.5),
)

# Fit concurrently: a single fit is a sequence of short jobs that leaves most of a cluster idle.
_CONCURRENT_FITS = 8


@dataclass(frozen=True)
class _Trial:
    """Model settings and the train and test ``split`` IDs for one validation run."""

    settings: ModelSettings
    train_on: Sequence[int]
    test_on: int


def holdout(
    weekly_df: DataFrame,
    test_weeks: int = TEST_WEEKS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> tuple[RiskModel, DataFrame]:
    """Train a model and return it with its scores for the last ``test_weeks`` labelled weeks.

    A gap keeps the training label windows from overlapping the test weeks.
    """
    labelled_df = _with_age(weekly_df)
    model = train(
        labelled_df.filter(F.col("age") >= test_weeks + SILENT_WEEKS), settings
    )
    return model, model.score(labelled_df.filter(F.col("age") < test_weeks).drop("age"))


def backtest(
    weekly_df: DataFrame,
    test_weeks: int = TEST_WEEKS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate each of the last labelled weeks, training only on labels available at the time."""
    oldest_split = test_weeks - 1 + SILENT_WEEKS
    split_df = _with_age(weekly_df).withColumn(
        "split", F.least("age", F.lit(oldest_split))
    )
    trials = [
        _Trial(settings, range(age + SILENT_WEEKS, oldest_split + 1), age)
        for age in range(test_weeks)
    ]
    test_week_start = F.when(F.col("split") < test_weeks, F.col("week_start")).alias(
        "week_start"
    )
    scored_df = _run_trials(
        trials, aggregate_examples(split_df, "split", test_week_start)
    )
    confusion_df = scored_df.groupBy("week_start").agg(
        *confusion_counts(F.col("count"))
    )
    return with_metrics(
        confusion_df.select(
            "week_start", row_count(), positive_count(), *CONFUSION_CELLS
        )
    )


def cross_validate(
    weekly_df: DataFrame,
    num_folds: int = FOLDS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run k-fold cross-validation grouped by repo, and return the metrics for each fold."""
    split_df = _assign_folds(weekly_df, num_folds)
    scored_df = _run_trials(
        _fold_trials(settings, num_folds), aggregate_examples(split_df, "split")
    )
    confusion_df = scored_df.groupBy("split").agg(*confusion_counts(F.col("count")))
    repo_counts_df = split_df.groupBy("split").agg(
        F.count_distinct("repo_name").alias("repos")
    )
    folds_df = repo_counts_df.join(confusion_df, "split").withColumnRenamed(
        "split", "fold"
    )
    return with_metrics(folds_df.select("fold", "repos", row_count(), *CONFUSION_CELLS))


def compare_settings(
    weekly_df: DataFrame,
    candidates: Sequence[ModelSettings] = CANDIDATE_SETTINGS,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Cross-validate each candidate on the same folds, and mark the ``best`` by F1."""
    trials = [
        trial for settings in candidates for trial in _fold_trials(settings, num_folds)
    ]
    scored_df = _run_trials(
        trials, aggregate_examples(_assign_folds(weekly_df, num_folds), "split")
    )
    setting_no = (
        (F.floor(F.col("trial") / num_folds) + 1).cast("int").alias("setting_no")
    )
    confusion_df = scored_df.groupBy(setting_no).agg(*confusion_counts(F.col("count")))
    names_df = weekly_df.sparkSession.tvf.posexplode(
        F.lit([str(settings) for settings in candidates])
    )
    settings_df = names_df.select(
        (F.col("pos") + 1).alias("setting_no"), F.col("col").alias("settings")
    )
    metrics_df = with_metrics(
        settings_df.join(confusion_df, "setting_no", "left").fillna(0)
    ).fillna(0.0)
    is_best = F.row_number().over(Window.orderBy(F.desc("f1"), "setting_no")) == 1
    return metrics_df.withColumn("best", is_best).select(
        "setting_no",
        "settings",
        row_count(),
        positive_count(),
        "tp",
        "fp",
        "f1",
        "best",
    )


def _with_age(weekly_df: DataFrame) -> DataFrame:
    """Materialize the labelled rows and add ``age``, in weeks before the latest labelled week."""
    week_number = F.floor(F.unix_seconds("week_start") / WEEK)
    labelled_df, last_week = materialize_with_metric(
        filter_labelled(weekly_df), F.max(week_number)
    )
    return labelled_df.withColumn("age", (F.lit(last_week) - week_number).cast("int"))


def _assign_folds(weekly_df: DataFrame, num_folds: int) -> DataFrame:
    """Materialize the labelled rows and add each repo's fold as ``split``.

    Repos are assigned to folds by a hash of their name. Hashing alone could leave a fold empty,
    so the first ``num_folds`` names in sort order are each assigned a different fold.
    """
    labelled_df = materialize(filter_labelled(weekly_df))
    first_repos = (
        labelled_df.select("repo_name").distinct().orderBy("repo_name").head(num_folds)
    )
    pinned_repos = F.lit([row.repo_name for row in first_repos]).cast("array<string>")
    pinned_position = F.nullif(
        F.array_position(pinned_repos, F.col("repo_name")), F.lit(0)
    )
    fold = F.pmod(
        F.coalesce(pinned_position, F.xxhash64("repo_name")), F.lit(num_folds)
    )
    return labelled_df.withColumn("split", fold.cast("int"))


def _fold_trials(settings: ModelSettings, num_folds: int) -> list[_Trial]:
    folds = range(num_folds)
    return [
        _Trial(settings, [other for other in folds if other != fold], fold)
        for fold in folds
    ]


def _run_trials(trials: Sequence[_Trial], examples_df: DataFrame) -> DataFrame:
    """Run trials concurrently and union their scored test examples, tagged by ``trial`` index."""
    examples_df = materialize(examples_df)
    counts_by_split = dict(examples_df.groupBy("split").agg(label_counts()).collect())

    def run_trial(index: int, trial: _Trial) -> DataFrame:
        train_counts = [counts_by_split.get(split, (0, 0)) for split in trial.train_on]
        num_negatives, num_positives = map(sum, zip(*train_counts))
        train_df = examples_df.filter(F.col("split").isin(*trial.train_on))
        model = fit(train_df, num_negatives, num_positives, trial.settings)
        scored_df = model.score(examples_df.filter(F.col("split") == trial.test_on))
        return scored_df.withColumn("trial", F.lit(index))

    inherit_job_group = inheritable_thread_target(examples_df.sparkSession)
    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inherit_job_group(run_trial), *item)
            for item in enumerate(trials)
        ]
    return reduce(DataFrame.unionByName, [future.result() for future in futures])

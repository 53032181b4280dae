"""Gradient-boosted trees that predict abandonment probability from one week's features.

Features are binned on a logarithmic scale, with two bins per doubling. Weekly rows with the same
bins are aggregated into one weighted example, which greatly reduces the number of training rows.
Every bin boundary is a candidate split. With raw values, MLlib would choose candidates from a
sample of rows, which is unreliable when the row weights are this skewed.
"""

from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.risk.labels import filter_labelled
from ebbwatch.schemas import FEATURES
from ebbwatch.sources.folders import Folder
from ebbwatch.sources.scratch import materialize_with_metric

DEFAULT_THRESHOLD = 0.5
_MIN_POSITIVE_WEIGHT = 1.5
_MAX_BINS = 128
_TREES_PER_CHECKPOINT = 20
_SEED = 1


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for tree count, depth, learning rate and class weighting.

    Abandonments are rare, so positives are upweighted until their total weight is ``balance``
    times that of the negatives. A minimum positive weight ensures that a false negative always
    costs more than a false positive, regardless of the class ratio.
    """

    trees: int = 10
    depth: int = 2
    learning_rate: float = 0.5
    balance: float = 0.8

    def __str__(self) -> str:
        return ", ".join(f"{name}={value}" for name, value in asdict(self).items())


DEFAULT_SETTINGS = ModelSettings()


@dataclass(frozen=True)
class RiskModel:
    """A fitted GBT model, or a ``constant`` risk if training data had fewer than two classes."""

    trees: GBTClassificationModel | None
    constant: float = 0.0
    features: tuple[str, ...] = FEATURES
    threshold: float = DEFAULT_THRESHOLD
    settings: ModelSettings = DEFAULT_SETTINGS

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``risk`` and ``flagged``, which is true when risk is at or above the threshold."""
        if self.trees is None:
            scored_df = df.withColumn("risk", F.lit(self.constant))
        else:
            predictions_df = self.trees.transform(
                df.withColumn("features", _feature_vector(self.features))
            )
            risk = vector_to_array("probability")[1]
            scored_df = predictions_df.select(*df.columns, risk.alias("risk"))
        return scored_df.withColumn("flagged", F.col("risk") >= self.threshold)

    def importances(self) -> dict[str, float]:
        """Return normalized gain-based feature importances, or all zeros if there are no splits."""
        if self.trees is None:
            return dict.fromkeys(self.features, 0.0)
        return dict(
            zip(self.features, self.trees.featureImportances.toArray().tolist())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, feature order, threshold and settings, overwriting any existing model."""
        folder = Folder(spark, path)
        if self.trees is not None:
            self.trees.write().overwrite().save(folder / "trees")
        metadata = {
            "has_trees": self.trees is not None,
            "constant": self.constant,
            "features": self.features,
            "threshold": self.threshold,
            "settings": asdict(self.settings),
        }
        folder.write_json("model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        folder = Folder(spark, path)
        if not folder.exists("model.json"):
            raise FileNotFoundError(f"no risk model at {path}")
        metadata = folder.read_json("model.json")
        trees = (
            GBTClassificationModel.load(folder / "trees")
            if metadata["has_trees"]
            else None
        )
        settings, threshold = load_tuning(spark, path)
        return cls(
            trees,
            metadata["constant"],
            tuple(metadata["features"]),
            threshold,
            settings,
        )


def load_tuning(spark: SparkSession, path: str) -> tuple[ModelSettings, float]:
    """Load the saved model's settings and threshold, or the defaults if no model exists."""
    folder = Folder(spark, path)
    metadata = folder.read_json("model.json") if folder.exists("model.json") else {}
    return ModelSettings(**metadata.get("settings", {})), metadata.get(
        "threshold", DEFAULT_THRESHOLD
    )


def aggregate_examples(weekly_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Group labelled rows by feature bins, label and ``group_cols``, with a ``count`` per group."""
    bin_cols = {f"{name}_level": _bin_feature(name) for name in FEATURES}
    return (
        filter_labelled(weekly_df)
        .withColumns(bin_cols)
        .groupBy(*bin_cols, "label", *group_cols)
        .agg(
            F.count("*").alias("count"), *[F.min(name).alias(name) for name in FEATURES]
        )
        .drop(*bin_cols)
    )


def label_counts() -> Column:
    """Build an aggregate of (negative, positive) week counts over ``aggregate_examples`` output."""
    counts = [
        F.sum(F.when(F.col("label") == label, F.col("count"))) for label in (0, 1)
    ]
    return F.struct(*map(F.zeroifnull, counts))


def train(
    weekly_df: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> RiskModel:
    """Fit a model to all labelled weeks."""
    examples_df, counts = materialize_with_metric(
        aggregate_examples(weekly_df), label_counts()
    )
    return fit(examples_df, *counts, settings)


def retrain(
    weekly_df: DataFrame, path: str, threshold: float | None = None
) -> RiskModel:
    """Train and save a model using the saved settings. ``threshold`` defaults to the saved one."""
    settings, saved_threshold = load_tuning(weekly_df.sparkSession, path)
    model = replace(
        train(weekly_df, settings),
        threshold=saved_threshold if threshold is None else threshold,
    )
    model.save(weekly_df.sparkSession, path)
    return model


def fit(
    examples_df: DataFrame,
    num_negatives: int,
    num_positives: int,
    settings: ModelSettings,
) -> RiskModel:
    """Fit a model to ``aggregate_examples`` output, given its ``label_counts``."""
    if not num_negatives or not num_positives:
        return RiskModel(
            trees=None, constant=1.0 if num_positives else 0.0, settings=settings
        )
    classifier = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        weightCol="weight",
        maxBins=_MAX_BINS,
        seed=_SEED,
        checkpointInterval=_TREES_PER_CHECKPOINT,
    )
    positive_weight = max(
        _MIN_POSITIVE_WEIGHT, settings.balance * num_negatives / num_positives
    )
    weight = F.col("count") * F.when(F.col("label") == 1, positive_weight).otherwise(
        1.0
    )
    train_df = examples_df.select(
        _feature_vector(FEATURES).alias("features"), "label", weight.alias("weight")
    )
    return RiskModel(classifier.fit(train_df).setPredictionCol(""), settings=settings)


def _feature_vector(features: tuple[str, ...]) -> Column:
    return array_to_vector(F.array(*map(_bin_feature, features)))


def _bin_feature(feature: str) -> Column:
    """Bin a feature on a log scale. Null averages in a repo's first week are treated as 0.

    Bin values are never 0, because MLlib infers zero counts from the sample weight instead of
    counting them directly.
    """
    value = f"coalesce({feature}, 0)"
    return F.expr(f"signum({value}) * floor(2 * log2(1 + 4 * abs({value}))) + 0.5")

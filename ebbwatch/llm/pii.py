"""PII detection and redaction with a weakly supervised span classifier.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on them. The
votes, weighted by estimated reliability, give each candidate a soft label. A logistic regression
is trained on those labels, using the votes, span shape and context words as features. Each
candidate is also included with its votes masked, so the model learns to classify spans on which
every labeler abstains.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.frames import batched_udf, unique_column_name
from ebbwatch.llm.pii_candidates import CANDIDATES_SCHEMA, propose
from ebbwatch.llm.pii_labelers import (
    LABELERS,
    estimate_reliabilities,
    log_odds,
    apply_labelers,
)
from ebbwatch.llm.words import utf8
from ebbwatch.operators.columns import with_column_once
from ebbwatch.sources.scratch import materialize_with_metric, staged

_FEATURE_BUCKETS = 2048
_REG_PARAM = 0.05
_MAX_ITERATIONS = 40
# Pseudo-count for each labeler voting alone, so the corpus need not contain such an example.
_LONE_VOTE_EXAMPLES = 20
_OUTPUT_FIELDS = ("kind", "start", "end", "certain")


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and classifier weights for votes and hashed features."""

    reliabilities: dict[str, float]
    vote_weights: Sequence[float]
    feature_weights: Sequence[float]

    def probability(self, span: Column) -> Column:
        """Return the probability that a span from ``voted_candidates`` is PII."""
        weights = _array_literal(self.feature_weights)
        votes = span["votes"]
        active_weights = F.transform(
            _slots(span["buckets"], votes), lambda i: F.get(weights, i)
        )
        return _sigmoid(
            _weighted_sum(votes, self.vote_weights) + _array_sum(active_weights)
        )


def voted_candidates(text_column: str = "text") -> Column:
    """Return candidate spans with their offsets, ``votes`` and feature ``buckets``, but no text.

    This is all that fitting and scoring need. When both run on the same texts, materialize it and
    pass it as ``candidates_column`` so that the texts are read and scanned only once.
    """

    def featurize(span: Column) -> Column:
        fields = [span[name].alias(name) for name in _OUTPUT_FIELDS]
        return F.struct(
            *fields,
            apply_labelers(span).alias("votes"),
            _feature_buckets(span).alias("buckets"),
        )

    return F.transform(_extract_candidates(text_column), featurize)


def fit_span_model(
    docs: DataFrame, text_column: str = "text", candidates_column: str | None = None
) -> SpanModel:
    """Estimate labeler reliabilities and train the classifier on all candidates in the corpus.

    Only votes and hashed features are stored, never the span text. If there are no candidates, as
    with an empty table, the model falls back to the labeler priors. If ``candidates_column`` is
    given, precomputed ``voted_candidates`` are read from it instead of scanning the texts.
    """
    candidates = (
        F.col(candidates_column) if candidates_column else voted_candidates(text_column)
    )
    spans = docs.select(F.explode(candidates).alias("span"))
    with staged(spans.select("span.kind", "span.votes", "span.buckets")) as votes_df:
        reliabilities = estimate_reliabilities(votes_df)
        weights = _train_classifier(votes_df, reliabilities)
    return SpanModel(
        {
            labeler.name: value
            for labeler, value in zip(LABELERS, reliabilities.tolist())
        },
        weights[: len(LABELERS)],
        weights[len(LABELERS) :],
    )


def with_spans(
    docs: DataFrame,
    model: SpanModel,
    threshold: float = 0.7,
    text_column: str = "text",
    candidates_column: str | None = None,
) -> DataFrame:
    """Add a ``spans`` array with ``kind``, ``start``, ``end``, ``certain`` and ``probability``.

    Well-formed e-mail and IPv4 addresses, card numbers and international phone numbers are marked
    ``certain`` and always reported. Other candidates must score at least ``threshold``. Offsets
    are in code points, end exclusive, and spans are sorted by kind and start. Null or empty text
    yields no spans. Rows are processed independently, so duplicate rows get identical spans and no
    shuffle is needed. If ``candidates_column`` is given, precomputed ``voted_candidates`` are read
    from it instead of scanning the texts.
    """

    def score_span(span: Column) -> Column:
        fields = [span[name].alias(name) for name in _OUTPUT_FIELDS]
        return F.struct(*fields, model.probability(span).alias("probability"))

    temp_column = unique_column_name(docs, "candidates")
    spans = F.filter(
        F.transform(temp_column, score_span),
        lambda span: span["certain"] | (span["probability"] >= threshold),
    )
    candidates = (
        F.col(candidates_column) if candidates_column else voted_candidates(text_column)
    )
    candidates_df = with_column_once(docs, temp_column, candidates)
    return candidates_df.withColumn("spans", spans).drop(temp_column)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans share one tag."""
    text_to_redact = F.when(F.size(spans) > 0, utf8(text))
    return F.coalesce(batched_udf(_redact_text, "string")(text_to_redact, spans), text)


def _train_classifier(votes_df: DataFrame, reliabilities: np.ndarray) -> list[float]:
    """Train on soft labels by emitting each example once per class, weighted by its probability."""
    lone_votes = np.diag([labeler.vote for labeler in LABELERS]).tolist()
    priors = votes_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(
            F.from_json(F.lit(json.dumps(lone_votes)), "array<array<int>>")
        ).alias("votes"),
        F.array().alias("buckets"),
        F.lit(_LONE_VOTE_EXAMPLES).alias("count"),
    )
    example_counts = votes_df.groupBy("votes", "buckets").count().unionByName(priors)
    examples, total_count = materialize_with_metric(example_counts, F.sum("count"))
    votes = F.col("votes")
    pii_prob = _sigmoid(_weighted_sum(votes, log_odds(reliabilities).tolist()))
    weights = F.transform(
        F.array(1 - pii_prob, pii_prob), lambda prob: prob * F.col("count")
    )
    augmented_votes = F.array_distinct(
        F.array(votes, F.array_repeat(F.lit(0), len(LABELERS)))
    )
    training_df = (
        examples.select(
            "votes", "buckets", F.posexplode(weights).alias("label", "weight")
        )
        .withColumn("votes", F.explode(augmented_votes))
        .withColumn("vote_vector", array_to_vector(votes))
        .withColumn("slots", _slots(F.col("buckets"), votes).cast("array<string>"))
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(slot) for slot in range(2 * _FEATURE_BUCKETS)], "slots", "bucket_vector"
    )
    assembler = VectorAssembler(
        inputCols=["vote_vector", "bucket_vector"], outputCol="features"
    )
    classifier = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        regParam=_REG_PARAM / total_count,
        maxIter=_MAX_ITERATIONS,
        tol=1e-9,
    )
    model = classifier.fit(assembler.transform(vectorizer.transform(training_df)))
    return model.coefficients.toArray().tolist()


def _extract_candidates(text_column: str) -> Column:
    return batched_udf(propose, CANDIDATES_SCHEMA)(utf8(text_column))


def _feature_buckets(span: Column) -> Column:
    """Hash a span's shape, length, and surrounding words and punctuation into feature buckets."""
    shape = span["value"]
    for pattern, symbol in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), ("[0-9]+", "0")):
        shape = F.regexp_replace(shape, pattern, symbol)
    before = F.lower(span["before"])
    after = F.lower(span["after"])
    features = [
        shape,
        F.length(span["value"]),
        F.regexp_extract(before, r"(\p{L}++)\P{L}*+$", 1),
        F.regexp_extract(before, r"(\p{L}++)\P{L}++\p{L}++\P{L}*+$", 1),
        F.regexp_extract(before, r"([^\p{L}0-9]*+)$", 1),
        F.regexp_extract(after, r"\p{L}+", 0),
    ]
    hashes = [
        F.hash(span["kind"], F.lit(index), value)
        for index, value in enumerate(features)
    ]
    return F.array(*[F.pmod(value, F.lit(_FEATURE_BUCKETS)) for value in hashes])


def _slots(buckets: Column, votes: Column) -> Column:
    """Map feature buckets to weight indices. Spans with no votes use a separate set of weights."""
    offset = F.when(F.exists(votes, lambda vote: vote != 0), 0).otherwise(
        _FEATURE_BUCKETS
    )
    return F.transform(buckets, lambda bucket: bucket + offset)


def _array_literal(values: Sequence[float]) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), "array<double>")


def _weighted_sum(votes: Column, weights: Sequence[float]) -> Column:
    return _array_sum(
        F.zip_with(votes, _array_literal(weights), lambda vote, weight: vote * weight)
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _sigmoid(value: Column) -> Column:
    return 1 / (1 + F.exp(-value))


def _redact_text(encoded: bytes | None, spans: list[dict]) -> str | None:
    if encoded is None:
        return None
    text = encoded.decode(errors="replace")
    parts = []
    cursor = 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])

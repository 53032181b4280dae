"""Rule-based quality filtering, backed by a table of text metrics and failure bitmasks.

The texts are read once. A policy is then just a pair of bitmasks, so evaluating another policy or
running rule ablations reads only the metrics table.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.frames import batched_udf, with_struct_fields
from ebbwatch.llm.words import utf8
from ebbwatch.sources.scratch import materialize


class QualityMetrics(NamedTuple):
    """Text statistics used by the rules. Lines are split on line feeds; blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_ellipsis_lines: int
    n_letter_words: int
    n_capital_words: int
    n_abusive_words: int
    n_digits: int
    n_broken_chars: int


# Failure condition for each rule. A rule's position determines its bit in stored metrics tables,
# so add new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 20 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_letter_words < 65 * n_words",
    "shouting": "100 * n_capital_words > 60 * n_words",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "digit_heavy": "100 * n_digits > 25 * word_chars",
    "very_long": "n_words > 100000",
    "abusive": "n_abusive_words >= 2 AND 500 * n_abusive_words > n_words",
}

_SYMBOLS = b"#*$%&|<>"
_DIGITS = b"0123456789"
_ASCII_NON_LETTERS = bytes(
    code
    for code in range(128)
    if not (bytes([code]).isalpha() or bytes([code]).isspace())
)
_ELLIPSES = (b"...", "…".encode())
# Non-whitespace control characters, and the Unicode replacement character for undecodable bytes.
_BROKEN_CHARACTER = re.compile("[\x00-\x08\x0e-\x1f\x7f-\x9f\ufffd]")
# Common English insults.
_ABUSIVE_WORDS = frozenset(
    b"clown dumb idiot idiots imbecile jerk loser losers moron morons pathetic scum stupid "
    b"worthless".split()
)


def mask_of(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    bits = {name: 1 << bit for bit, name in enumerate(RULES)}
    return sum(bits[name] for name in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps a document that fails no ``required`` rule and at most ``tolerated`` advisory ones."""

    version: str
    required: tuple[str, ...]
    advisory: tuple[str, ...] = ()
    tolerated: int = 0

    def __post_init__(self) -> None:
        if unknown := {*self.required, *self.advisory} - RULES.keys():
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    def keeps(self, failures: Column) -> Column:
        n_warnings = F.bit_count(failures.bitwiseAND(mask_of(self.advisory)))
        return (failures.bitwiseAND(mask_of(self.required)) == 0) & (
            n_warnings <= self.tolerated
        )


MINIMAL = QualityPolicy("minimal-1", ("too_short", "repetitive"))
STANDARD = QualityPolicy(
    "standard-1",
    required=(
        *MINIMAL.required,
        "symbol_heavy",
        "odd_word_length",
        "few_letters",
        "shouting",
        "broken_encoding",
    ),
    advisory=("duplicate_lines", "trailing_off", "digit_heavy", "very_long"),
    tolerated=1,
)
STRICT = QualityPolicy("strict-1", (*STANDARD.required, *STANDARD.advisory, "abusive"))


def with_quality_metrics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``QualityMetrics`` columns for each full text and a ``failures`` bitmask of failed rules.

    Null or empty text has all-zero metrics and fails only ``too_short``. Rows are processed
    independently, so duplicate rows get identical results and no shuffle is needed.
    """
    schema = ", ".join(f"{name} bigint" for name in QualityMetrics._fields)
    metrics_df = with_struct_fields(
        docs, batched_udf(measure, schema)(utf8(text_column))
    )
    bits = [
        F.expr(condition).cast("bigint") * mask_of([name])
        for name, condition in RULES.items()
    ]
    return metrics_df.withColumn("failures", sum(bits))


def write_quality_metrics(
    docs: DataFrame,
    path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write the metrics, without the text, to a new folder or scratch space and read them back."""
    metrics_df = with_quality_metrics(
        docs.select(id_column, text_column), text_column
    ).drop(text_column)
    if path is None:
        return materialize(metrics_df)
    metrics_df.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def with_verdict(metrics_df: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add a ``kept`` flag for rows that pass the policy, and its version as ``policy``."""
    return metrics_df.withColumns(
        {"kept": policy.keeps(F.col("failures")), "policy": F.lit(policy.version)}
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD
) -> DataFrame:
    """Count the documents that fail each rule, and the effect of dropping or requiring the rule.

    ``regained_*`` counts what the policy would also keep without the rule. ``lost_*`` counts what
    it keeps now but would reject if the rule were required. Metrics are pre-aggregated by bitmask.
    """
    mask_totals = metrics_df.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        F.struct(
            F.lit(name).alias("rule"),
            F.lit(mask_of([name])).cast("bigint").alias("bit"),
        )
        for name in RULES
    ]
    failures, bit = F.col("failures"), F.col("bit")
    fails_rule = failures.bitwiseAND(bit) != 0
    passes_policy = policy.keeps(failures)
    cases = {
        "failed": fails_rule,
        "regained": ~passes_policy
        & policy.keeps(failures.bitwiseAND(F.bitwise_not(bit))),
        "lost": passes_policy & fails_rule,
    }
    totals = [
        F.sum(F.when(condition, F.col(unit)).otherwise(0)).alias(f"{case}_{unit}")
        for case, condition in cases.items()
        for unit in ("documents", "words")
    ]
    return (
        mask_totals.select("*", F.inline(F.array(*rules))).groupBy("rule").agg(*totals)
    )


def measure(text: bytes) -> QualityMetrics:
    """Compute quality metrics for UTF-8 text. All non-ASCII characters count as letters."""
    words = text.split()
    characters = b"".join(words).decode(errors="replace")
    lines = [line for line in text.split(b"\n") if line.strip()]
    letter_words = text.translate(None, _ASCII_NON_LETTERS).lower().split()
    return QualityMetrics(
        n_words=len(words),
        word_chars=len(characters),
        n_symbols=len(text) - len(text.translate(None, _SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_trigram_words(words),
        n_lines=len(lines),
        n_ellipsis_lines=sum(line.rstrip().endswith(_ELLIPSES) for line in lines),
        n_letter_words=len(letter_words),
        n_capital_words=sum(map(bytes.isupper, words)),
        n_abusive_words=sum(map(_ABUSIVE_WORDS.__contains__, letter_words)),
        n_digits=len(text) - len(text.translate(None, _DIGITS)),
        n_broken_chars=len(_BROKEN_CHARACTER.findall(characters)),
    )


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(3)))

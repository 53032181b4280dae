"""Exact substring deduplication: remove long repeated word sequences using suffix automata.

A *window* is ``min_words`` consecutive words. Matching every document against an automaton for
every part of the corpus would take quadratic time, so the corpus is sharded by content:

1. A window's *anchor* (minimizer) is the minimum hash of its ``anchor_words``-word n-grams, so
   equal windows have equal anchors. Adjacent windows with the same anchor form a *passage*.
2. A passage whose anchor occurs only once contains no repeats. The rest form the reference, which
   is sharded by anchor and stores each distinct passage with its occurrence count.
3. One suffix automaton is built per shard. Each passage is matched against its own shard's
   automaton, and the matching statistics give the repeated spans.

Hashes are used only to route passages. The automata compare the actual words.
"""

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.frames import (
    batched_udf,
    document_key,
    flat_map,
    releasing_shuffles,
    unique_column_name,
)
from ebbwatch.llm.suffix_automaton import SuffixAutomaton
from ebbwatch.llm.words import RollingHash, hash_words, utf8
from ebbwatch.operators.joins import BROADCAST_BYTES, prepare_join_side, skew_join
from ebbwatch.sources.scratch import materialize, materialize_with_metric, staged

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


@dataclass(frozen=True)
class RepeatSettings:
    """Deduplication settings. Only ``min_words``, the minimum repeat length, affects the result.

    ``shard_words`` is the target shard size. An anchor with more than ``hot_anchor`` occurrences
    would cause skew, so its windows are sharded individually by window hash. The automata are
    broadcast if the reference has at most ``broadcast_words`` words; each word takes about 400
    bytes per Python worker. Above that threshold, each automaton stays in the task that built it.
    """

    min_words: int = 35
    anchor_words: int = 12
    shard_words: int = 30_000
    hot_anchor: int = 4_000
    broadcast_words: int = 250_000
    broadcast_bytes: int = BROADCAST_BYTES

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must be from 1 to min_words")


def with_repeats_removed(
    docs: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``removed_spans``, their word count ``n_removed``, and the remaining ``kept_text``.

    A word is removed if it is in a window that also occurs elsewhere in the input, including in
    the same document. All occurrences are removed, so duplicate rows at least one window long are
    emptied. Spans are maximal, zero-based, end-exclusive word ranges. Retained words keep their
    trailing whitespace. Text without repeats, including nulls and text shorter than a window, is
    unchanged.
    """
    doc_key = document_key(id_column, text_column)
    texts = docs.select(doc_key.alias("doc"), utf8(text_column).alias("text"))
    key_col = unique_column_name(docs, "doc_key")
    spans_col = unique_column_name(docs, "spans")
    with releasing_shuffles(docs.sparkSession):
        merged_spans = _merged(_find_repeated_spans(texts, settings))
        doc_spans = prepare_join_side(
            merged_spans, 32 * F.size("spans"), settings.broadcast_bytes
        )
    affected_text = F.when(F.col(spans_col).isNotNull(), utf8(text_column))
    deduped_text = batched_udf(_remove_spans, "binary")(affected_text, spans_col).cast(
        "string"
    )
    removed = F.coalesce(spans_col, F.array())
    n_removed = F.aggregate(
        removed, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    output_columns = {
        "removed_spans": removed,
        "n_removed": n_removed.cast("bigint"),
        "kept_text": F.coalesce(deduped_text, text_column),
    }
    joined = docs.withColumn(key_col, doc_key).join(
        doc_spans.toDF(key_col, spans_col), key_col, "left"
    )
    return joined.withColumns(output_columns).drop(key_col, spans_col)


def _find_repeated_spans(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return ``(doc, start, end)`` spans that together cover every repeated window."""
    candidate_docs = texts.join(_find_shared_anchors(texts, settings), "doc")
    extracted = flat_map(
        candidate_docs.select("doc", "text", "shared", "hot"),
        partial(_extract_shared_passages, settings=settings),
        "offset int, route bigint, words int, passage binary",
    )
    passages, total_words = materialize_with_metric(
        extracted.withColumn("digest", F.xxhash64("passage")), F.sum("words")
    )
    shard_id = F.pmod("route", F.lit((total_words or 0) // settings.shard_words + 1))
    reference, reference_words = materialize_with_metric(
        passages.groupBy("route", "digest", "words", "passage").count(), F.sum("words")
    )
    can_broadcast = (reference_words or 0) <= settings.broadcast_words
    match_fn = _match_by_broadcast if can_broadcast else _match_in_shards
    sharded = (df.withColumn("shard", shard_id) for df in (passages, reference))
    matched = match_fn(*sharded, settings.min_words)
    return matched.select("doc", "offset", F.inline("spans")).select(
        "doc",
        *[(F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end")],
    )


def _find_shared_anchors(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return each document's ``shared`` (non-unique) anchors and the subset that are ``hot``."""
    anchors_udf = batched_udf(
        partial(_anchor_occurrences, settings=settings), "array<bigint>"
    )
    with staged(
        texts.select("doc", anchors_udf("text").alias("anchors"))
    ) as staged_anchors:
        anchors = staged_anchors.select("doc", F.explode("anchors").alias("anchor"))
        repeated = anchors.groupBy("anchor").count().filter("count > 1")
        shared = materialize(
            repeated.select(
                "anchor", (F.col("count") > settings.hot_anchor).alias("hot")
            )
        )
        by_doc = (
            anchors.join(shared, "anchor")
            .groupBy("doc")
            .agg(
                F.collect_set("anchor").alias("shared"),
                F.collect_set(F.when(F.col("hot"), F.col("anchor"))).alias("hot"),
            )
        )
        return prepare_join_side(
            by_doc, 8 * (F.size("shared") + F.size("hot")), settings.broadcast_bytes
        )


def _match_by_broadcast(
    passages: DataFrame, reference: DataFrame, min_words: int
) -> DataFrame:
    """Add each passage's repeated ``spans`` by broadcasting all automata to the executors."""

    def serialize_automaton(shard: pa.Table) -> pa.Table:
        serialized = cloudpickle.dumps(_build_automaton(shard))
        return pa.table({"shard": shard["shard"][:1], "automaton": [serialized]})

    automata_df = reference.groupBy("shard").applyInArrow(
        serialize_automaton, "shard bigint, automaton binary"
    )
    broadcast_automata = passages.sparkSession.sparkContext.broadcast(
        dict(automata_df.collect())
    )
    automaton_cache: dict[int, SuffixAutomaton] = {}

    def match_passage(shard_id: int, passage: bytes) -> list[tuple[int, int]]:
        if shard_id not in automaton_cache:
            automaton_cache[shard_id] = pickle.loads(broadcast_automata.value[shard_id])
        return automaton_cache[shard_id].repeated_spans(passage.split(), min_words)

    return passages.withColumn(
        "spans", batched_udf(match_passage, _SPANS_SCHEMA)("shard", "passage")
    )


def _match_in_shards(
    passages: DataFrame, reference: DataFrame, min_words: int
) -> DataFrame:
    """Add repeated ``spans`` by matching each distinct passage in its shard and joining back."""

    def match_shard(shard: pa.Table) -> pa.Table:
        automaton = _build_automaton(shard)
        spans = [
            automaton.repeated_spans(passage.split(), min_words)
            for passage in shard["passage"].to_pylist()
        ]
        join_keys = shard.select(["route", "digest"])
        return join_keys.append_column("spans", pa.array(spans, _SPANS_ARROW_TYPE))

    passage_spans = reference.groupBy("shard").applyInArrow(
        match_shard, f"route bigint, digest bigint, spans {_SPANS_SCHEMA}"
    )
    return skew_join(passages, passage_spans, ["route", "digest"], "inner")


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per ``doc``."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy("doc", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    passages = map(bytes.split, shard["passage"].to_pylist())
    return SuffixAutomaton(zip(passages, shard["count"].to_pylist()))


def _find_passage_bounds(
    text: RollingHash, settings: RepeatSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return passage anchors and bounds: each passage's first window, then the window count."""
    min_hashes = text.windows(settings.anchor_words)
    width = 1
    ngrams_per_window = settings.min_words - settings.anchor_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    starts = np.flatnonzero(
        np.append(len(min_hashes) > 0, min_hashes[1:] != min_hashes[:-1])
    )
    return min_hashes[starts], np.append(starts, len(min_hashes))


def _anchor_occurrences(text: bytes, settings: RepeatSettings) -> np.ndarray:
    """Return every anchor occurrence, keeping duplicates to detect repeats within a passage."""
    rolling_hash = RollingHash(hash_words(text.split()))
    hashes = rolling_hash.windows(settings.anchor_words)
    anchors = np.sort(_find_passage_bounds(rolling_hash, settings)[0])
    return hashes[anchors.searchsorted(hashes) < anchors.searchsorted(hashes, "right")]


def _extract_shared_passages(
    text: bytes, shared: list[int], hot: list[int], settings: RepeatSettings
) -> Iterator[tuple[int, int, int, bytes]]:
    """Yield the offset, routing key, word count and text of each passage with a shared anchor."""
    words, size = text.split(), settings.min_words
    rolling_hash = RollingHash(hash_words(words))
    anchors, bounds = map(
        np.ndarray.tolist, _find_passage_bounds(rolling_hash, settings)
    )
    window_hashes = rolling_hash.windows(size).tolist() if hot else []
    shared_anchors = set(shared)
    hot_anchors = set(hot)
    for anchor, first, end in zip(anchors, bounds, bounds[1:]):
        if anchor in hot_anchors:
            for start in range(first, end):
                yield start, window_hashes[start], size, b" ".join(
                    words[start : start + size]
                )
        elif anchor in shared_anchors:
            passage = words[first : end + size - 1]
            yield first, anchor, len(passage), b" ".join(passage)


def _remove_spans(text: bytes | None, spans: list[dict[str, int]]) -> bytes | None:
    if text is None:
        return None
    words = _WORD_AND_SPACE.findall(text)
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(words)]
    indent = text[: len(text) - len(text.lstrip())]
    return indent + b"".join(
        b"".join(words[start:end]) for start, end in zip(starts, ends)
    )

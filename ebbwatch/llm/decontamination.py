"""Detect documents that contain a benchmark item, even if it is reordered or lightly edited.

Words are case-insensitive runs of letters and digits. A *seed* is the hash of an n-gram of
``min_match`` words. A join on seeds finds candidate items that could reach the coverage threshold
in a document, and greedy string tiling then measures their actual coverage. A Bloom filter of the
benchmark's seeds removes nearly all other seeds before the join, so the join scales with the
number of matches rather than the corpus size.
"""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.bloom import BloomFilter
from ebbwatch.llm.frames import (
    batched_udf,
    document_key,
    unique_column_name,
    with_struct_fields,
)
from ebbwatch.llm.tiling import Tile, Tiler
from ebbwatch.llm.words import RollingHash, hash_words, normalized_words, utf8
from ebbwatch.operators.columns import with_column_once
from ebbwatch.operators.joins import BROADCAST_BYTES, prepare_join_side, skew_join
from ebbwatch.sources.scratch import materialize, materialize_with_metric

_NON_ASCII_SEPARATOR = re.compile(r"[^\x00-\x7f\w]")
_TILES_SCHEMA = "array<array<struct<item_start: int, text_start: int, length: int>>>"


@dataclass(frozen=True)
class TilingSettings:
    """Thresholds and size limits for benchmark leak detection.

    An item has leaked if tiles of at least ``min_match`` words cover a ``threshold`` fraction of
    it. They must also cover ``min_covered`` words, or all of a shorter item, so that a single
    boilerplate phrase is not flagged. Seeds shared by more than ``common_seed_items`` items are
    excluded from the join when that cannot cause a false negative. The Bloom filter uses four
    bytes per seed, capped at ``filter_bytes`` per Python worker, and does not affect the result.
    """

    min_match: int = 4
    threshold: float = 0.5
    min_covered: int = 10
    common_seed_items: int = 16
    filter_bytes: int = BROADCAST_BYTES
    broadcast_bytes: int = BROADCAST_BYTES

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "tiles need a word, and the threshold must be above 0 and at most 1"
            )


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``leaks``: the ``item_id``, ``coverage`` and ``tiles`` of each item found in a document.

    Leaks are sorted by item, and ``contaminated`` flags rows that have any. ``benchmark`` has the
    columns ``item_id`` and ``text``. Null or empty texts and items shorter than ``min_match``
    never match. Duplicate documents get identical results, and duplicate items are reported once.

    The benchmark's seed index and the candidates are each broadcast if they fit within
    ``broadcast_bytes``. Otherwise a shuffle join is used, with the same result.
    """
    leaks_column = unique_column_name(docs, "found")
    annotated = _with_leak_list(
        docs, benchmark, settings, id_column, text_column, leaks_column
    )
    results = F.struct(
        F.col(leaks_column).alias("leaks"),
        (F.size(leaks_column) > 0).alias("contaminated"),
    )
    return with_struct_fields(annotated, results).drop(leaks_column)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``with_leaks`` flags as contaminated, leaving the rest unchanged."""
    leaks_column = unique_column_name(docs, "found")
    annotated = _with_leak_list(
        docs, benchmark, settings, id_column, text_column, leaks_column
    )
    return annotated.filter(F.size(leaks_column) == 0).drop(leaks_column)


def tokens_of(text: bytes) -> np.ndarray:
    if not text.isascii():
        text = _NON_ASCII_SEPARATOR.sub(
            " ", text.decode(errors="replace").casefold()
        ).encode()
    return hash_words(normalized_words(text))


def _with_leak_list(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings,
    id_column: str,
    text_column: str,
    leaks_column: str,
) -> DataFrame:
    # Key collisions are harmless: a document is only tiled against extra candidate items.
    doc_key = F.xxhash64(document_key(id_column, text_column))
    texts = docs.select(doc_key.alias("doc"), utf8(text_column).alias("text"))
    join_key, items, tiles = (
        unique_column_name(docs, n) for n in ("doc_key", "items", "tiles")
    )
    candidates = _find_candidates(
        texts, _prepare_benchmark_items(benchmark, settings), settings
    ).toDF(join_key, items)
    tiling_udf = batched_udf(
        partial(_compute_tiles, min_match=settings.min_match), _TILES_SCHEMA
    )
    candidate_text = F.when(F.col(items).isNotNull(), utf8(text_column))
    joined = docs.withColumn(join_key, doc_key).join(candidates, join_key, "left")
    tiled = with_column_once(
        joined, tiles, tiling_udf(candidate_text, F.col(items)["tokens"])
    )

    def detect_leak(item: Column, item_tiles: Column) -> Column:
        covered_words = F.aggregate(
            item_tiles, F.lit(0), lambda acc, tile: acc + tile["length"]
        )
        leak = F.struct(
            item["item_id"].alias("item_id"),
            (covered_words / F.size(item["tokens"])).alias("coverage"),
            item_tiles.alias("tiles"),
        )
        return F.when(covered_words >= item["needed"], leak)

    leaks = F.sort_array(F.array_compact(F.zip_with(items, tiles, detect_leak)))
    return tiled.withColumn(leaks_column, F.coalesce(leaks, F.array())).drop(
        join_key, items, tiles
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, settings: TilingSettings
) -> DataFrame:
    """Deduplicate items and add ``tokens``, ``seeds`` and the word count ``needed`` for a leak."""
    text, word_count = utf8("text"), F.size("tokens")
    threshold_words = F.ceil(
        word_count * F.lit(settings.threshold).cast("decimal(10,9)")
    )
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .select(
            F.xxhash64(F.to_json(F.struct("item_id", "text"))).alias("item"),
            "item_id",
            batched_udf(tokens_of, "array<bigint>")(text).alias("tokens"),
            batched_udf(partial(_seeds, settings=settings), "array<bigint>")(
                text
            ).alias("seeds"),
        )
    )
    min_words = F.greatest(
        threshold_words, F.least(word_count, F.lit(settings.min_covered))
    ).cast("int")
    return materialize(items.withColumn("needed", min_words))


def _build_seed_index(items: DataFrame, settings: TilingSettings) -> DataFrame:
    """Build an inverted index of seed positions, with the word count seeds must cover per item.

    An instruction prefix shared by thousands of items would join them all to every document that
    quotes it. If an item's common seeds cannot reach the leak threshold on their own, they are
    excluded from the index and assumed to match.
    """
    postings = items.select(
        "item", "needed", F.posexplode("seeds").alias("start", "seed")
    )
    common_seeds = (
        postings.groupBy("seed")
        .agg((F.count_distinct("item") > settings.common_seed_items).alias("common"))
        .filter("common")
    )
    postings = skew_join(postings, common_seeds, ["seed"], "left")
    assumed_coverage = (
        postings.filter("common")
        .groupBy("item", "needed")
        .agg(_covered_word_count(settings).alias("assumed"))
        .filter("assumed < needed")
    )
    return (
        postings.join(assumed_coverage, ["item", "needed"], "left")
        .filter("common IS NULL OR assumed IS NULL")
        .select(
            "seed",
            "item",
            "start",
            F.expr("needed - coalesce(assumed, 0)").alias("needed"),
        )
    )


def _find_candidates(
    texts: DataFrame, items: DataFrame, settings: TilingSettings
) -> DataFrame:
    """Find ``items`` per ``doc`` with enough seed coverage, an upper bound on tile coverage."""
    seed_index, seed_count = materialize_with_metric(
        _build_seed_index(items, settings), F.count("*")
    )
    bloom = BloomFilter(seed_index.select("seed"), seed_count, settings.filter_bytes)
    candidate_seeds_udf = batched_udf(
        lambda text: np.unique(bloom.possible_members(_seeds(text, settings))),
        "array<bigint>",
    )
    pairs = (
        texts.select("doc", F.explode(candidate_seeds_udf("text")).alias("seed"))
        .join(prepare_join_side(seed_index, 0, settings.broadcast_bytes), "seed")
        .groupBy("doc", "item", "needed")
        .agg(_covered_word_count(settings).alias("covered"))
        .filter("covered >= needed")
    )
    candidates = (
        skew_join(pairs.select("doc", "item"), items.drop("seeds"), ["item"], "inner")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("item_id", "tokens", "needed")).alias("items"))
    )
    return prepare_join_side(
        candidates, F.octet_length(F.to_json("items")), settings.broadcast_bytes
    )


def _covered_word_count(settings: TilingSettings) -> Column:
    """Return an aggregate counting the word positions covered by the seeds at each ``start``."""
    positions = F.transform(
        F.collect_set("start"),
        lambda start: F.sequence(start, start + settings.min_match - 1),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _seeds(text: bytes, settings: TilingSettings) -> np.ndarray:
    return RollingHash(tokens_of(text)).windows(settings.min_match)


def _compute_tiles(
    text: bytes | None, items: list[list[int]], min_match: int
) -> list[list[Tile]] | None:
    if text is None:
        return None
    tiler = Tiler(tokens_of(text), min_match)
    return [tiler.tiles(np.array(tokens, np.int64)) for tokens in items]

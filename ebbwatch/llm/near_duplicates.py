"""Detect near-duplicate documents using SimHash fingerprints and vantage-point trees.

Fingerprints are deduplicated first, so any number of copies becomes a single point. The top levels
of each tree partition the points into overlapping shards, and a task searches the subtree within
each shard. It emits only enough edges to connect its matches, never all pairs. The search is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ebbwatch.llm.frames import batched_udf, document_key, unique_column_name
from ebbwatch.llm.vantage_tree import (
    find_close_pairs,
    fit_tree,
    route_to_leaves,
    tree_metrics,
)
from ebbwatch.llm.words import utf8
from ebbwatch.operators.graphs import connected_components
from ebbwatch.operators.joins import BROADCAST_BYTES, prepare_join_side, skew_join
from ebbwatch.sources.scratch import materialize, materialize_with_metric

_HASH_SEED = 42
_SAMPLES_PER_SHARD = 64


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash near-duplicate detection.

    Fingerprints are built from shingles of ``shingle_words`` words, and match when their Hamming
    distance is at most ``max_distance``.

    The top levels of the trees are fitted on a sample of 64 fingerprints per ``shard_size``, capped
    at ``max_sample``, which also bounds the broadcast size. The sample affects only shard balance,
    not the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    shard_size: int = 8192
    max_sample: int = 1_000_000
    broadcast_bytes: int = BROADCAST_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 64:
            raise ValueError(
                "shingles need a word, and the distance must be from 0 to 64"
            )


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    A-Z are lower-cased and every occurrence of a shingle counts. Text shorter than a shingle is
    treated as one shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its group.

    Groups are connected components. Null, empty and blank texts all have fingerprint 0 and so share
    a group. Duplicate rows are preserved. ``component_id`` is null only if all ids in the group are.
    """
    grouped = _assign_groups(docs, settings, id_column, text_column)
    return grouped.select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each of ``duplicate_groups``.

    Ties on id are broken by the smaller text hash. If rows tie on both, only one is kept.
    The texts are shuffled only if the list of rows to drop is too large to broadcast.
    """
    key_col = unique_column_name(docs, "key")
    key_counts = (
        _assign_groups(docs, settings, id_column, text_column)
        .groupBy("key", (F.col("key") == F.col("first")).alias("stays"))
        .count()
    )
    duplicate_keys = prepare_join_side(
        key_counts.filter("NOT stays OR count > 1"), 0, settings.broadcast_bytes
    )
    join_key = F.col("key").alias(key_col)
    keyed_docs = docs.withColumn(key_col, document_key(id_column, text_column))
    unique_docs = keyed_docs.join(duplicate_keys.select(join_key), key_col, "left_anti")
    exact_duplicates = keyed_docs.join(
        duplicate_keys.filter("stays").select(join_key), key_col, "left_semi"
    )
    return unique_docs.unionByName(exact_duplicates.dropDuplicates([key_col])).drop(
        key_col
    )


def fingerprint_links(
    fingerprints: DataFrame, count: int, settings: SimHashSettings
) -> DataFrame:
    """Return edges (``a``, ``b``) that give the same connected components as all close pairs.

    ``fingerprints`` holds ``count`` distinct fingerprints.
    """
    metrics = tree_metrics(settings.max_distance)
    max_distance = settings.max_distance
    sample = _sample_fingerprints(fingerprints, count, settings)
    broadcast_trees = fingerprints.sparkSession.sparkContext.broadcast(
        [fit_tree(sample, metric, _SAMPLES_PER_SHARD) for metric in metrics]
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_id, tree in enumerate(broadcast_trees.value):
                for shard_ids, points in route_to_leaves(
                    tree, _to_fingerprint_array(batch)
                ):
                    columns = [
                        np.full_like(shard_ids, tree_id),
                        shard_ids,
                        points.view(np.int64),
                    ]
                    yield pa.record_batch(columns, ["tree", "shard", "fingerprint"])

    def search_shard(shard: pa.Table) -> pa.Table:
        points = np.sort(_to_fingerprint_array(shard))
        parents = np.arange(len(points))
        for left, right in find_close_pairs(
            points, metrics[shard["tree"][0].as_py()], max_distance
        ):
            _union(parents, left, right)
        signed = points.view(np.int64)
        roots = signed[_find_roots(parents, np.arange(len(points)))]
        return pa.table({"a": signed[roots != signed], "b": roots[roots != signed]})

    return (
        fingerprints.select("fingerprint")
        .mapInArrow(assign_shards, "tree int, shard int, fingerprint bigint")
        .groupBy("tree", "shard")
        .applyInArrow(search_shard, "a bigint, b bigint")
    )


def _assign_groups(
    docs: DataFrame, settings: SimHashSettings, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``first``, its group's representative key."""
    simhash_udf = batched_udf(
        partial(simhash, shingle_words=settings.shingle_words), "bigint"
    )
    doc_fingerprints = materialize(
        docs.select(
            document_key(id_column, text_column).alias("key"),
            simhash_udf(utf8(text_column)).alias("fingerprint"),
        )
    )
    distinct_fingerprints, count = materialize_with_metric(
        doc_fingerprints.groupBy("fingerprint").agg(_representative_key("key")),
        F.count("*"),
    )
    components = connected_components(
        fingerprint_links(distinct_fingerprints, count, settings)
    )
    members = components.union(components.select("smallest", "smallest").distinct())
    members = members.toDF("fingerprint", "root")
    representatives = (
        members.join(distinct_fingerprints, "fingerprint")
        .groupBy("root")
        .agg(_representative_key("first"))
    )
    labeled_members = skew_join(members, representatives, ["root"], "inner")
    groups = distinct_fingerprints.join(
        labeled_members.select("fingerprint", F.col("first").alias("linked")),
        "fingerprint",
        "left",
    ).select("fingerprint", F.coalesce("linked", "first").alias("first"))
    return skew_join(doc_fingerprints, groups, ["fingerprint"], "left")


def _representative_key(key_col: str) -> Column:
    return F.min_by(key_col, F.struct(F.col(key_col)["id"].isNull(), key_col)).alias(
        "first"
    )


def _sample_fingerprints(
    fingerprints: DataFrame, count: int, settings: SimHashSettings
) -> np.ndarray:
    modulus = max(
        settings.shard_size // _SAMPLES_PER_SHARD, -(-count // settings.max_sample), 1
    )
    sample = fingerprints.select("fingerprint").filter(
        F.xxhash64("fingerprint") % modulus == 0
    )
    return np.sort(_to_fingerprint_array(sample.limit(settings.max_sample).toArrow()))


def _to_fingerprint_array(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the root of each node in a union-find forest, applying path halving in place."""
    while ((node_parents := parents[nodes]) != nodes).any():
        parents[nodes] = parents[node_parents]
        nodes = parents[nodes]
    return nodes


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))

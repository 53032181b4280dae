import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ebbwatch.llm import queries
from ebbwatch.llm.near_duplicates import (
    SimHashSettings,
    drop_near_duplicates,
    duplicate_groups,
    fingerprint_links,
    simhash,
)
from ebbwatch.llm.vantage_tree import (
    find_close_pairs,
    fit_tree,
    route_to_leaves,
    tree_metrics,
)
from tests.building import make_df
from tests.comparing import sort_rows, collect_dicts, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_passthrough_columns_preserved,
    make_documents_df,
    edge_case_rows,
    generate_text,
    split,
    with_passthrough_columns,
)


def reference_simhash(text):
    words = [word.encode().lower() for word in split(text)]
    shingles = [
        words[start : start + 3] for start in range(max(1, len(words) - 2)) if words
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_close_pairs(points, max_distance):
    is_close = np.bitwise_count(points[:, None] ^ points) <= max_distance
    return set(zip(*(indices.tolist() for indices in np.nonzero(np.triu(is_close, 1)))))


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.fixture(scope="module")
def points():
    """Return random fingerprints, near-duplicate chains and a dense cluster sharing its high bits."""
    rng = np.random.default_rng(4)
    chain_steps = [rng.integers(0, 2**64, 600, np.uint64)]
    for n_flips in (1, 3, 3, 4, 2):
        bit_masks = np.uint64(1) << rng.integers(0, 64, (n_flips, 600), np.uint64)
        chain_steps.append(chain_steps[-1] ^ np.bitwise_or.reduce(bit_masks))
    cluster = chain_steps[0][0] ^ rng.integers(0, 2**18, 900, np.uint64)
    return np.unique(np.concatenate([*chain_steps, cluster]))


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "one TWO",
        "a b c d",
        "É\xa0é\x1cx\x0by z\r\nz z z z",
        generate_text(1, 300),
    ],
)
def test_simhash_matches_reference_implementation(text):
    assert simhash(text.encode(), 3) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 6])
def test_tree_search_matches_brute_force(points, max_distance):
    actual_pairs = {
        pair
        for metrics in tree_metrics(max_distance)
        for left, right in find_close_pairs(points, metrics, max_distance)
        for pair in zip(left.tolist(), right.tolist())
    }
    assert actual_pairs == brute_force_close_pairs(points, max_distance)


def test_shards_are_balanced_with_bounded_replication():
    fingerprints = np.random.default_rng(1).integers(0, 2**64, 200_000, np.uint64)
    tree = fit_tree(fingerprints[::100], tree_metrics(3)[0], 64)
    shards = np.concatenate(
        [leaves for leaves, _ in route_to_leaves(tree, fingerprints)]
    )
    assert np.bincount(shards).max() < 2 * 6400 and len(shards) < 3.5 * len(
        fingerprints
    )


def test_sharded_links_yield_same_components_as_brute_force(spark, points):
    fingerprints = points.view(np.int64).tolist()
    fingerprints_df = make_df(
        "fingerprint bigint", [(value,) for value in fingerprints]
    )
    links = collect_rows(
        fingerprint_links(
            fingerprints_df, len(fingerprints), SimHashSettings(shard_size=256)
        )
    )
    pairs = [
        (fingerprints[a], fingerprints[b])
        for a, b in brute_force_close_pairs(points, 3)
    ]
    assert reference_connected_components(
        fingerprints, links
    ) == reference_connected_components(fingerprints, pairs)


@pytest.mark.parametrize("broadcast_bytes", [10**7, -1], ids=["broadcast", "shuffled"])
def test_keeps_one_row_per_duplicate_group(spark, as_if_large, broadcast_bytes):
    original = generate_text(1, 5000)
    near_duplicate_rows = [
        (None, original, None),
        (5, f"{original} more", "b"),
        (7, original.upper(), "a"),
    ]
    hot_key_rows = [(1000 + i, "the same again", "web") for i in range(3000)]
    docs = with_passthrough_columns(
        make_df(DOCUMENT_SCHEMA, edge_case_rows() + near_duplicate_rows + hot_key_rows),
        "fingerprint",
        "stays",
    )
    deduplicated_df = drop_near_duplicates(
        docs, SimHashSettings(broadcast_bytes=broadcast_bytes)
    )
    result = collect_dicts(deduplicated_df)
    expected = [None, -8, 5, 900, 903, 904, 906, 906, 1000]
    assert sort_rows((row["doc_id"],) for row in result) == [
        (doc_id,) for doc_id in expected
    ]
    assert deduplicated_df.columns == docs.columns
    assert_passthrough_columns_preserved(result, "fingerprint", "stays")


def test_duplicate_groups_include_all_edge_case_rows(spark):
    groups_df = duplicate_groups(
        with_passthrough_columns(
            make_df(DOCUMENT_SCHEMA, edge_case_rows()), "fingerprint"
        )
    )
    self_mapped_rows = [
        (doc_id, doc_id) for doc_id in (None, -8, -8, 900, 903, 904, 906, 906)
    ]
    assert collect_rows(groups_df, "doc_id", "component_id") == sort_rows(
        [*self_mapped_rows, (901, 900), (902, 900)]
    )
    assert duplicate_groups(make_documents_df([])).count() == 0


def test_query_on_sample_data(spark, sample_dir):
    ids, texts = zip(
        *collect_rows(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    fingerprints = [reference_simhash(text) for text in texts]
    pairs = [
        (ids[a], ids[b])
        for a, b in brute_force_close_pairs(np.array(fingerprints, np.uint64), 3)
    ]
    component_ids = reference_connected_components(ids, pairs)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in zip(ids, fingerprints)
    ]
    assert collect_rows(queries.near_duplicate_groups(spark, sample_dir)) == expected

import random
import re
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm import queries
from ebbwatch.llm.decontamination import (
    TilingSettings,
    drop_contaminated,
    tokens_of,
    with_leaks,
)
from ebbwatch.llm.tiling import Tiler
from ebbwatch.llm.words import hash_words
from tests.building import make_df
from tests.comparing import collect_dicts, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_passthrough_columns_preserved,
    make_documents_df,
    edge_case_rows,
    get_executed_plan,
    generate_text,
    with_passthrough_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"
ITEM_WORDS = generate_text(1, 40).split()


def brute_force_greedy_tiling(item, text, min_match):
    """Repeatedly take the first longest match over all position pairs until none reaches ``min_match``."""
    item, text, tiles = list(item), list(text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                pairs = zip(item[i:], text[j:])
                length = [*(a is not None and a == b for a, b in pairs), False].index(
                    False
                )
                best = max(best, (i, j, length), key=lambda tile: tile[2])
        i, j, length = best
        if length < min_match:
            return tiles
        item[i : i + length] = text[j : j + length] = [None] * length
        tiles.append(best)


@settings(max_examples=400, deadline=None)
@given(st.text("abc", max_size=20), st.text("abcd", max_size=40), st.integers(1, 4))
def test_tiling_matches_brute_force(item, text, min_match):
    tiles = Tiler(hash_words(text), min_match).tiles(hash_words(item))
    assert tiles == brute_force_greedy_tiling(item, text, min_match)


@pytest.mark.parametrize(
    "codes", [range(128), range(0xD800), range(0xE000, sys.maxunicode + 1)]
)
def test_tokens_are_casefolded_unicode_alphanumeric_sequences(codes):
    text = " ".join(f"a{chr(code_point)}B" for code_point in codes)
    expected = hash_words(re.findall(r"[^\W_]+", text.casefold()))
    assert np.array_equal(tokens_of(text.encode()), expected)


def test_tiles_repeated_token_without_enumerating_all_matches():
    assert Tiler(np.ones(200_000, np.int64), 4).tiles(np.ones(2_000, np.int64)) == [
        (0, 0, 2_000)
    ]


@pytest.mark.parametrize("broadcast_bytes", [10**7, -1], ids=["broadcast", "shuffled"])
def test_detects_embedded_reordered_and_partial_leaks(
    spark, as_if_large, broadcast_bytes
):
    chunks = [" ".join(ITEM_WORDS[start : start + 5]) for start in range(0, 40, 5)]
    expected_coverage = {
        f"{generate_text(2, 50)} {' '.join(ITEM_WORDS)} {generate_text(3, 50)}": [1.0],
        f" {generate_text(4, 9)}.\n".join(reversed(chunks)): [1.0],
        "!! ".join(ITEM_WORDS).upper(): [1.0],
        " ".join(
            word if index % 10 else "changed" for index, word in enumerate(ITEM_WORDS)
        ): [0.9],
        " ".join(ITEM_WORDS[:20]): [0.5],
        " ".join(ITEM_WORDS[:19] * 9): [],
        " ".join(reversed(ITEM_WORDS)): [],
        "too short": [],
    }
    items = [
        (7, " ".join(ITEM_WORDS)),
        (7, " ".join(ITEM_WORDS)),
        (8, None),
        (9, "too short"),
        (None, ""),
    ]
    doc_rows = [(None, text, None) for text in expected_coverage] * 2 + edge_case_rows()
    docs = with_passthrough_columns(make_df(DOCUMENT_SCHEMA, doc_rows), "leaks")
    leaks_df = with_leaks(
        docs,
        make_df(ITEM_SCHEMA, items),
        TilingSettings(broadcast_bytes=broadcast_bytes),
    )
    result = collect_dicts(leaks_df)
    assert len(result) == len(doc_rows)
    for row in result:
        assert [leak["coverage"] for leak in row["leaks"]] == expected_coverage.get(
            row["text"], []
        )
        assert row["contaminated"] == bool(row["leaks"])
    assert_passthrough_columns_preserved(result)
    assert ("BroadcastExchange" in get_executed_plan(leaks_df)) == (broadcast_bytes > 0)


@pytest.mark.parametrize(
    "filter_bytes", [10**6, 0], ids=["roomy filter", "full filter"]
)
def test_seed_join_finds_all_leaks_when_common_seeds_are_pruned(spark, filter_bytes):
    rng = random.Random(5)

    def generate_words(count):
        return rng.choices("abcde", k=count)

    items = [[*"abcdeab", *generate_words(rng.randint(0, 14))] for _ in range(12)]
    texts = [
        generate_words(rng.randint(0, 25)) + rng.choice([[], [*"abcdeab"]])
        for _ in range(60)
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if 10 * sum(length for *_, length in brute_force_greedy_tiling(item, text, 3))
        >= 7 * len(item)
    ]
    leaks_df = with_leaks(
        make_documents_df(map(" ".join, texts)),
        make_df(ITEM_SCHEMA, list(enumerate(map(" ".join, items)))),
        TilingSettings(
            3, 0.7, min_covered=1, common_seed_items=2, filter_bytes=filter_bytes
        ),
    )
    assert 0 < len(expected) < len(items) * len(texts) / 2
    assert (
        collect_rows(leaks_df.selectExpr("doc_id", "explode(leaks.item_id)"))
        == expected
    )


def test_empty_tables(spark):
    benchmark = make_df(ITEM_SCHEMA, [(None, " ".join(ITEM_WORDS))])
    docs = make_documents_df([" ".join(ITEM_WORDS), None])
    assert collect_rows(drop_contaminated(docs, benchmark)) == [(1, None, "web")]
    assert collect_rows(
        drop_contaminated(docs, make_df(ITEM_SCHEMA, []))
    ) == collect_rows(docs)
    assert with_leaks(make_documents_df([]), benchmark).count() == 0


def test_query_flags_only_sample_documents_containing_a_benchmark_item(
    spark, sample_dir
):
    items = collect_rows(queries.read_table(spark, sample_dir, "benchmark"), "text")
    texts = collect_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, any(item in text for (item,) in items)) for doc_id, text in texts
    ]
    assert (
        collect_rows(
            queries.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(is_contaminated for _, is_contaminated in expected)

import random
from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm import queries, queries_sql
from ebbwatch.llm.repeated_passages import RepeatSettings, with_repeats_removed
from ebbwatch.llm.suffix_automaton import SuffixAutomaton
from tests.building import make_df
from tests.comparing import collect_dicts, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_agrees_with_sql,
    assert_passthrough_columns_preserved,
    make_documents_df,
    edge_case_rows,
    generate_text,
    split,
    with_passthrough_columns,
)

SHORT_PASSAGE_SETTINGS = RepeatSettings(min_words=8, anchor_words=3, shard_words=500)
SETTINGS_BY_STRATEGY = {
    "broadcast": SHORT_PASSAGE_SETTINGS,
    "shuffled": replace(SHORT_PASSAGE_SETTINGS, broadcast_words=-1, broadcast_bytes=-1),
    "hot anchors": replace(SHORT_PASSAGE_SETTINGS, broadcast_words=-1, hot_anchor=20),
}


def brute_force_retained_words(texts, ngram_size):
    """Count all n-grams and return each text's words that no repeated n-gram covers."""

    def extract_ngrams(words):
        return [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]

    counts = Counter(ngram for text in texts for ngram in extract_ngrams(split(text)))
    retained_words = {}
    for text in texts:
        starts = [
            start
            for start, ngram in enumerate(extract_ngrams(split(text)))
            if counts[ngram] > 1
        ]
        removed_indices = {
            i for start in starts for i in range(start, start + ngram_size)
        }
        retained_words[text] = [
            word for i, word in enumerate(split(text)) if i not in removed_indices
        ]
    return retained_words


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.tuples(st.text("ab", max_size=12), st.integers(1, 2)), max_size=4),
    st.text("abc", max_size=15),
)
def test_matching_statistics_agree_with_brute_force(passages, text):
    def count_occurrences(substring):
        return sum(
            n * p.startswith(substring, start)
            for p, n in passages
            for start in range(len(p))
        )

    expected = [
        max(
            [
                0,
                *(
                    end - start
                    for start in range(end)
                    if count_occurrences(text[start:end]) > 1
                ),
            ]
        )
        for end in range(1, len(text) + 1)
    ]
    assert SuffixAutomaton(passages).matching_statistics(text) == expected


@pytest.mark.parametrize("way", SETTINGS_BY_STRATEGY)
def test_repeat_removal_matches_brute_force(spark, as_if_large, way):
    rng = random.Random(8)
    random_texts = [
        " ".join(rng.choices("abcA", k=rng.randrange(80))) for _ in range(150)
    ]
    overlapping_texts = [
        f"{generate_text(n, n % 5)} {generate_text(0, 11)} {generate_text(-n - 500, n % 3)}"
        for n in range(1, 60)
    ]
    texts = [*random_texts, *overlapping_texts, "la " * 8, "di " * 9, "do re mi " * 400]
    rows = edge_case_rows() + [(i % 100, text, None) for i, text in enumerate(texts)]
    docs = with_passthrough_columns(
        make_df(DOCUMENT_SCHEMA, rows), "spans", "n_removed"
    )
    result = collect_dicts(with_repeats_removed(docs, SETTINGS_BY_STRATEGY[way]))
    expected = brute_force_retained_words(
        [text for _, text, _ in rows], SHORT_PASSAGE_SETTINGS.min_words
    )
    assert len(result) == len(rows)
    for row in result:
        assert split(row["kept_text"]) == expected[row["text"]]
        assert row["n_removed"] == len(split(row["text"])) - len(expected[row["text"]])
        assert row["removed_spans"] or row["kept_text"] == row["text"]
    assert_passthrough_columns_preserved(result, "spans")


def test_default_minimum_repeat_length_is_35_words(spark):
    long_passage = generate_text(1, 35)
    short_passage = generate_text(2, 34)
    texts = [
        f" A\n{long_passage}\tB  {short_passage}\n",
        f"{short_passage} C {long_passage.replace(' ', '  ')}",
    ]
    result = with_repeats_removed(make_documents_df(texts))
    assert collect_rows(result, "doc_id", "kept_text", "removed_spans") == [
        (0, f" A\nB  {short_passage}\n", [{"start": 1, "end": 36}]),
        (1, f"{short_passage} C ", [{"start": 35, "end": 70}]),
    ]


def test_handles_empty_input(spark):
    assert with_repeats_removed(make_documents_df([])).count() == 0


def test_query_on_sample_data(spark, sample_dir):
    result = queries.repeat_removal(spark, sample_dir)
    assert_agrees_with_sql(result, sample_dir, queries_sql.WORDS_KEPT_AFTER_REPEATS)

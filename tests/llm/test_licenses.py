from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm import queries, queries_sql
from ebbwatch.llm.license_templates import CORE_MENTIONS, TEMPLATES
from ebbwatch.llm.licenses import LicenseIndex, build_index, with_licenses
from ebbwatch.llm.words import normalized_words
from tests.building import make_df
from tests.comparing import collect_dicts
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_agrees_with_sql,
    assert_passthrough_columns_preserved,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_passthrough_columns,
)

NOTICES = {
    template.label: template.text for template in TEMPLATES if template.key_phrases
}
WORDS = "under the mit license apache version 2 cc by nc".split()


@pytest.fixture(scope="module")
def index(spark):
    return build_index(
        make_documents_df(["the of and to a is in it or by under this", None])
    )


def match_license_labels(index, text):
    matches = index.matches(normalized_words(text.encode()), 0.7)
    return {match.label for match in matches if not match.superseded}


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.label)
def test_each_template_matches_only_its_own_label(index, template):
    assert match_license_labels(
        index,
        f"{generate_text(1, 30)}\n# {template.text.upper()}\n{generate_text(2, 30)}",
    ) == {template.label}


def test_notice_match_tolerates_edits_but_requires_key_phrases_and_word_order(index):
    edited = NOTICES["mit"].replace("any person", "any natural or legal person")
    edited = edited.replace("merge,", "")
    [match] = index.matches(normalized_words(edited.encode()), 0.7)
    assert match.label == "mit" and 0.9 < match.score < 1
    assert (
        match_license_labels(
            index, NOTICES["mit"].replace("free of charge", "for a charge")
        )
        == set()
    )
    phrases = "permission is hereby granted, free of charge, without restriction"
    assert (
        match_license_labels(
            index, f"{phrases} {generate_text(3, 20)}".join(NOTICES["mit"].split(" "))
        )
        == set()
    )


def test_index_uses_rare_corpus_words_as_anchors(spark):
    german_index = build_index(
        make_documents_df(["mit the", "mit under the", "mit"]), CORE_MENTIONS[:1]
    )
    assert german_index.postings == {b"under": [(0, 0)], b"license": [(0, 3)]}


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*WORDS, *(mention.text for mention in CORE_MENTIONS)])
    ).map(" ".join),
    st.permutations(range(1, len(WORDS) + 1)),
)
def test_finds_all_mentions_regardless_of_word_frequencies(text, frequencies):
    index = LicenseIndex(CORE_MENTIONS, dict(zip(map(str.encode, WORDS), frequencies)))
    words = normalized_words(text.encode())
    expected = [
        (start, mention.label)
        for start in range(len(words))
        for mention in CORE_MENTIONS
        if words[start:][: len(phrase := normalized_words(mention.text.encode()))]
        == phrase
    ]
    assert [
        (match.start, match.label) for match in index.matches(words, 1.0)
    ] == expected


def test_handles_edge_case_rows(index):
    licensed_rows = [
        (1, "CC_BY\x00nc; cc by ncé, CC BY-NC", None),
        (2, "cc by nc " * 20_000, "web"),
        (2, "cc by nc " * 20_000, "web"),
    ]
    docs = with_passthrough_columns(
        make_df(DOCUMENT_SCHEMA, edge_case_rows() + licensed_rows), "n_words"
    )
    result = collect_dicts(with_licenses(docs, index))
    starts = defaultdict(list)
    for row in result:
        starts[row["doc_id"]] += [match["start"] for match in row["licenses"]]
    assert starts.pop(1) == [0, 6] and starts.pop(2) == 2 * list(range(0, 60_000, 3))
    assert not any(starts.values())
    assert [row["n_words"] for row in result if row["doc_id"] in (900, 901, 902)] == [
        0,
        0,
        0,
    ]
    assert_passthrough_columns_preserved(result)
    assert (
        with_licenses(make_documents_df([]), build_index(make_documents_df([]))).count()
        == 0
    )


def test_query_on_sample_data(spark, sample_dir):
    result = queries.license_labels(spark, sample_dir)
    assert_agrees_with_sql(result, sample_dir, queries_sql.CORE_LICENSE_MENTIONS)
    matched_rows = collect_dicts(
        result.filter("labels != '' OR base_labels != '' OR score != 0")
    )
    assert all(
        {*row["base_labels"].split(",")} <= {"", *row["labels"].split(",")}
        for row in matched_rows
    )
    assert all(0 < row["score"] <= 1 for row in matched_rows)
    assert any(row["labels"] == "gpl-3" for row in matched_rows)

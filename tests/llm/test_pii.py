"""Tests for PII detection and redaction. All names, numbers, addresses and keys are synthetic."""

import hashlib
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbwatch.llm import pii, pii_candidates, queries
from ebbwatch.llm.pii_candidates import propose
from ebbwatch.llm.pii_labelers import LABELERS, estimate_reliabilities
from tests.building import make_df
from tests.comparing import sort_rows, collect_dicts, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_passthrough_columns_preserved,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_passthrough_columns,
)

REDACTIONS = {
    "\U0001f600 to ann.b@mail.example.org.": "\U0001f600 to [EMAIL].",
    "from 10.0.0.255, not 10.0.0.256": "from [IP], not 10.0.0.256",
    "4111 1111 1111 1111 or 4111 1111 1111 1112": "[CARD] or 4111 1111 1111 1112",
    "ring +1 (555) 010-9999 now": "ring [PHONE] now",
    "ann [at] example [dot] com": "[EMAIL]",
    "call (415) 555-0134": "call [PHONE]",
    "SSN: 219-09-9999": "SSN: [NATIONAL_ID]",
    "pay GB82 WEST 1234 5698 7654 32 today": "pay [IBAN] today",
    "amex 378282246310005": "amex [CARD]",
    "seen at 2001:db8::8a2e:370:7334 at 12:30:45": "seen at [IP] at 12:30:45",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "[SECRET]"',
    "Ask John Smith or Mrs. Quimby": "Ask [NAME] or Mrs. [NAME]",
    "born on 1990-04-01, moved 2015-06-01": "born on [BIRTH_DATE], moved 2015-06-01",
    "she lives at 12 Sample Street now": "she lives at [ADDRESS] now",
}
FRAGMENTS = [
    *"a_@.+- (é",
    "0",
    "25",
    "0256",
    "1.2",
    "a@b.c",
    "+1 55",
    "4111111111111111",
]
NON_PII_TEXTS = [
    "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9",
    "see 123e4567-e89b-12d3-a456-426614174000 and my-best-recipes-of-2024",
    "order 415-555-0134 has shipped",
    "the Apache License, Version 2.0 of New York",
    "ISBN 9780306406157 costs 1234567890 cents",
    "meet me at the dot on the map",
]


def find_required_spans(text):
    """Return the spans that must always be detected, using simple reference regexes."""

    def extract_digits(value):
        return [int(char) for char in value if char in "0123456789"]

    def is_valid_card_number(value):
        luhn_terms = [
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(value)))
        ]
        return (
            16 <= len(luhn_terms) <= 19
            and sum(d // 10 + d % 10 for d in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(make_documents_df([*REDACTIONS, *NON_PII_TEXTS, None]))


def collect_redactions(docs, model):
    spans_df = pii.with_spans(docs, model)
    return dict(
        collect_rows(
            spans_df.select(
                "text", pii.redact_spans(F.col("text"), F.col("spans")).alias("r")
            )
        )
    )


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_spans_marked_certain_match_reference_regexes(text):
    assert [
        span[:3] for span in propose(text.encode()) if span.certain
    ] == find_required_spans(text)


FUZZ_FRAGMENTS = [
    *FRAGMENTS,
    *REDACTIONS,
    *NON_PII_TEXTS,
    *[
        "\n",
        "\n\n",
        "\r\n",
        "日本",
        "Émile Über",
        "Sra. Ñu",
        "Prof ",
        "McKay ",
        "4222222222222",
    ],
    *[
        "fe80::A1",
        "1/2/2000",
        "AKIA" + "B" * 16,
        "7" + "k" * 19,
        "k" * 10 + "7" + "k" * 9,
    ],
]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=12),
    st.sampled_from(["", " ", "\n"]),
)
def test_candidates_match_full_text_scan(fragments, separator):
    encoded = separator.join(fragments).encode()
    candidates = propose(encoded)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            pii_candidates,
            "_matches_within",
            lambda regex, text, _: re.finditer(regex, text),
        )
        assert candidates == propose(encoded)


def test_patterns_scan_only_candidate_lines():
    non_pii_text = "Yes. It took 12 days: ask the café.\n" * 50
    pii_text = "Ann Lee, (415) 555-0134\n" * 2
    text = non_pii_text + pii_text + non_pii_text
    shape = pii_candidates._text_shape(text)
    scanned_regions = {
        text[start:end]
        for pattern in pii_candidates.PATTERNS
        for start, end in pattern.trigger(shape)
    }
    assert scanned_regions == {pii_text}


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a.", "+1(", "a1-", "A", "f:", "a at "]
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    propose((unit * 100_000 + " @ 1 : a dot b").encode())
    assert time.process_time() - start_time < 10


def test_classifier_detects_pii_without_false_positives(model):
    assert collect_redactions(
        make_documents_df([*REDACTIONS, *NON_PII_TEXTS]), model
    ) == REDACTIONS | dict(zip(NON_PII_TEXTS, NON_PII_TEXTS))


def test_model_fit_on_empty_input_falls_back_to_priors(spark):
    empty_df = make_documents_df([])
    untrained_model = pii.fit_span_model(empty_df)
    assert untrained_model.reliabilities == pytest.approx(
        {labeler.name: labeler.prior for labeler in LABELERS}
    )
    assert pii.with_spans(empty_df, untrained_model).count() == 0
    assert (
        collect_redactions(make_documents_df(REDACTIONS), untrained_model) == REDACTIONS
    )


def test_classifier_learns_context_feature_not_covered_by_labelers(spark):
    rng = random.Random(1)

    def generate_sentences(count, prefix):
        dates = [
            f"19{rng.randint(10, 99)}-0{rng.randint(1, 9)}-15" for _ in range(count)
        ]
        return [
            f"{generate_text(rng.random(), 3)} {prefix} {d} {generate_text(rng.random(), 3)}"
            for d in dates
        ]

    trained_model = pii.fit_span_model(
        make_documents_df(
            generate_sentences(150, "born natal")
            + generate_sentences(150, "build nightly")
        )
    )
    pii_texts = generate_sentences(50, "natal")
    non_pii_texts = generate_sentences(50, "nightly")
    held_out_redactions = collect_redactions(
        make_documents_df(pii_texts + non_pii_texts), trained_model
    )
    assert sum("[BIRTH_DATE]" in held_out_redactions[text] for text in pii_texts) >= 48
    assert all(held_out_redactions[text] == text for text in non_pii_texts)


def test_reliabilities_are_recovered_without_labels(spark):
    rng = np.random.default_rng(3)
    true_reliabilities = np.linspace(0.95, 0.6, len(LABELERS))
    polarities = np.array([labeler.vote for labeler in LABELERS])
    labels = rng.choice([-1, -1, 1], (20_000, 1))
    vote_mask = rng.random((len(labels), len(true_reliabilities))) < 0.4 * np.where(
        labels == polarities, true_reliabilities, 1 - true_reliabilities
    )
    votes_df = make_df(
        "kind string, votes array<int>",
        [("ip", v) for v in (vote_mask * polarities).tolist()],
    )
    assert estimate_reliabilities(votes_df) == pytest.approx(
        true_reliabilities, abs=0.03
    )


def test_handles_edge_case_rows(model):
    rows = [*edge_case_rows(), (None, "a@b.org", None), (None, "a@b.org", None)]
    result = collect_dicts(
        pii.with_spans(
            with_passthrough_columns(make_df(DOCUMENT_SCHEMA, rows), "spans"), model
        )
    )
    assert sorted(len(row["spans"]) for row in result) == [0] * len(
        edge_case_rows()
    ) + [1, 1]
    assert_passthrough_columns_preserved(result)


def test_query_scans_text_once_without_persisting_it(spark, tmp_path):
    duplicate_rows = [
        (None, "a@b.org", None),
        (7, "a@b.org", None),
        (7, "call (415) 555-0134", None),
    ] * 2
    docs = make_df(DOCUMENT_SCHEMA, [*edge_case_rows(), *duplicate_rows]).union(
        make_documents_df([*REDACTIONS, *NON_PII_TEXTS])
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.personal_data(spark, str(tmp_path))
    assert not any("documents.parquet" in file for file in result.inputFiles())
    assert "a@b.org" not in str(spark.read.parquet(*result.inputFiles()).collect())
    expected = [
        (
            row["doc_id"],
            ",".join("{kind}:{start}:{end}".format(**span) for span in row["spans"]),
        )
        for row in collect_dicts(pii.with_spans(docs, pii.fit_span_model(docs)))
    ]
    assert collect_rows(result, "doc_id", "spans") == sort_rows(expected)


def test_query_handles_empty_input(spark, tmp_path):
    make_documents_df([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.personal_data(spark, str(tmp_path)).count() == 0


def test_query_on_sample_data(spark, sample_dir):
    texts = dict(
        collect_rows(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    result = collect_dicts(queries.personal_data(spark, sample_dir))
    assert len(result) == len(texts)
    for row in result:
        text, spans = texts[row["doc_id"]], set(filter(None, row["spans"].split(",")))
        expected = [":".join(map(str, span)) for span in find_required_spans(text)]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
        secret_spans = {
            f"secret:{m.start(1)}:{m.end(1)}"
            for m in re.finditer(r'token = "(\w+)"', text)
        }
        assert spans >= {*expected, *secret_spans}
        assert not spans or re.search("[0-9@]|AKIA", text)

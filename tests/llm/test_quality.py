from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ebbwatch.llm import quality, queries, queries_sql
from ebbwatch.llm.quality import (
    MINIMAL,
    RULES,
    STANDARD,
    STRICT,
    QualityPolicy,
    mask_of,
)
from tests.building import make_df
from tests.comparing import collect_dicts, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_agrees_with_sql,
    assert_passthrough_columns_preserved,
    make_documents_df,
    edge_case_rows,
    get_executed_plan,
    generate_text,
    with_passthrough_columns,
)

CLEAN_TEXT = generate_text(1, 100)
NUMERIC_TEXT = " ".join(f"x{number}" for number in range(10**6, 10**6 + 60))
# Each text is deliberately constructed to fail the rules listed in its key.
TEXTS_BY_FAILURES = {
    (): CLEAN_TEXT,
    ("too_short",): generate_text(1, 49),
    ("repetitive",): f"{CLEAN_TEXT} {CLEAN_TEXT}",
    ("symbol_heavy",): CLEAN_TEXT.replace(" ", "# "),
    ("odd_word_length",): CLEAN_TEXT.replace(" ", "overlongending "),
    ("few_letters",): CLEAN_TEXT.replace(" ", " -- "),
    ("shouting",): CLEAN_TEXT.upper(),
    ("broken_encoding",): CLEAN_TEXT.replace("a", "\ufffd"),
    ("duplicate_lines",): f"menu\nmenu\n{CLEAN_TEXT}",
    ("trailing_off",): f"{CLEAN_TEXT}…",
    ("digit_heavy",): NUMERIC_TEXT,
    ("trailing_off", "digit_heavy"): f"{NUMERIC_TEXT}...",
    ("very_long",): generate_text(2, 100_001),
    ("abusive",): f"Idiot! {CLEAN_TEXT} stupid",
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("quality") / "ledger")
    return quality.write_quality_metrics(
        make_documents_df(TEXTS_BY_FAILURES.values()), path
    )


def get_accepted_cases(metrics_df, policy):
    accepted_rows = collect_rows(
        quality.with_verdict(metrics_df, policy).filter("kept"), "doc_id"
    )
    return {list(TEXTS_BY_FAILURES)[doc_id] for (doc_id,) in accepted_rows}


def test_each_rule_sets_its_own_bit(ledger):
    assert collect_rows(ledger, "doc_id", "failures") == list(
        enumerate(map(mask_of, TEXTS_BY_FAILURES))
    )
    assert {rule for rules in TEXTS_BY_FAILURES for rule in rules} == set(RULES)
    assert "text" not in ledger.columns


def test_policies_are_applied_to_stored_failure_bitmask(ledger):
    assert get_accepted_cases(ledger, MINIMAL) == set(TEXTS_BY_FAILURES) - {
        ("too_short",),
        ("repetitive",),
    }
    assert get_accepted_cases(ledger, STANDARD) == {
        (),
        ("abusive",),
        *((r,) for r in STANDARD.advisory),
    }
    assert get_accepted_cases(ledger, STRICT) == {()}
    with pytest.raises(ValueError, match="unknown rules"):
        QualityPolicy("typo", ("too_shrot",))


def test_ablations_match_rerunning_policy_without_each_rule(ledger):
    accepted_cases = get_accepted_cases(ledger, STANDARD)
    result = collect_dicts(quality.compute_rule_ablations(ledger))
    assert {row["rule"] for row in result} == set(RULES)
    for row in result:
        rule = row["rule"]
        ablated_policy = replace(
            STANDARD,
            required=tuple(set(STANDARD.required) - {rule}),
            advisory=tuple(set(STANDARD.advisory) - {rule}),
        )
        assert row["failed_documents"] == sum(
            rule in rules for rules in TEXTS_BY_FAILURES
        )
        assert row["regained_documents"] == len(
            get_accepted_cases(ledger, ablated_policy) - accepted_cases
        )
        assert row["lost_documents"] == sum(rule in rules for rules in accepted_cases)


def test_metrics_match_hand_computed_values():
    metrics = quality.measure(
        "a é\xa0b c\n\n \n \na é\xa0b c\nx\nx \nz z z z <#>".encode()
    )
    assert metrics[:6] == (13, 19, 3, 1, 10, 5)


def test_handles_edge_case_rows(spark):
    result = collect_dicts(
        quality.with_quality_metrics(
            with_passthrough_columns(
                make_df(DOCUMENT_SCHEMA, edge_case_rows()), "n_words"
            )
        )
    )
    failures_by_id = {
        r["doc_id"]: (r["n_words"], r["failures"]) for r in result if r["failures"]
    }
    short_mask = mask_of(["too_short"])
    short_and_broken_mask = mask_of(["too_short", "broken_encoding"])
    assert failures_by_id == {
        900: (0, short_mask),
        901: (0, short_mask),
        902: (0, short_mask),
        903: (2, short_and_broken_mask),
    }
    assert len(result) == len(edge_case_rows())
    assert_passthrough_columns_preserved(result)
    assert (
        quality.compute_rule_ablations(
            quality.write_quality_metrics(make_documents_df([]))
        ).count()
        == 0
    )


def test_filter_evaluates_udf_once_without_shuffle(spark):
    plan = get_executed_plan(
        quality.with_verdict(
            quality.with_quality_metrics(make_documents_df([CLEAN_TEXT]))
        ).filter("kept")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_query_on_sample_data(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert_agrees_with_sql(
        verdicts_df, sample_dir, queries_sql.BASE_QUALITY_MEASUREMENTS
    )
    labeled_df = verdicts_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    matches_label = F.col("kept") == ((F.col("quality") == 1) & ~F.col("base_failed"))
    assert labeled_df.agg(F.avg(matches_label.cast("int"))).first()[0] > 0.99

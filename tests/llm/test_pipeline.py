from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.building import make_df
from tests.comparing import collect_dicts, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_passthrough_columns_preserved,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_passthrough_columns,
)

STAGES = dict(corpus_pipeline.STAGES)
BENCHMARK_ITEM = generate_text(500, 30)
RESULT_COLUMN_NAMES = (
    "n_words failures kept fingerprint leaks target positions position epoch".split()
)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    benchmark_df = make_df("item_id bigint, text string", [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, corpus_dir, tmp_path, as_if_large):
    clean_rows = [(n, generate_text(n, 100), "abc"[n % 3]) for n in range(300)]
    rows_to_drop = [
        (301, generate_text(301, 100).upper(), "c"),
        (302, clean_rows[7][1].replace(" ", "\n", 1), "c"),
        (303, f"{generate_text(303, 100)} {BENCHMARK_ITEM}", "c"),
    ]
    make_df(DOCUMENT_SCHEMA, clean_rows + rows_to_drop).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == ["doc_id", "text", "source"]
        ids_per_stage.append(pq.read_table(tmp_path / name)["doc_id"].to_pylist())
    for ids, remaining_ids_to_drop in zip(ids_per_stage, [[302, 303], [303], []]):
        assert sorted(ids) == [*range(300), *remaining_ids_to_drop]
    assert Counter("abc"[doc_id % 3] for doc_id in ids_per_stage[-1]) == {
        "a": 50,
        "b": 100,
        "c": 150,
    }

    assignments = collect_rows(
        corpus_pipeline.run(spark, corpus_dir), "shard", "slot", "doc_id"
    )
    assert [doc_id for *_, doc_id in assignments] == ids_per_stage[-1]
    assert set(Counter(shard for shard, *_ in assignments).values()) == {7, 8}


@pytest.mark.parametrize(
    "name, expected",
    {
        "quality_rules": [None, -8, -8, 904, 906, 906],
        "simhash_near_dedup": [None, -8, 900, 903, 904, 906, 906],
        "benchmark_decontamination": [doc_id for doc_id, *_ in edge_case_rows()],
        "source_mixing": [None, 903, 906, 906] * 3 + [904],
        "sharding": [doc_id for doc_id, *_ in edge_case_rows()],
    }.items(),
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, name, expected
):
    docs = with_passthrough_columns(
        make_df(DOCUMENT_SCHEMA, edge_case_rows()), *RESULT_COLUMN_NAMES
    )
    result = STAGES[name](spark, docs, corpus_dir)
    output_rows = collect_dicts(result)
    assert Counter(row["doc_id"] for row in output_rows) == Counter(expected)
    assert result.columns[: len(docs.columns)] == docs.columns
    assert_passthrough_columns_preserved(output_rows, *RESULT_COLUMN_NAMES)
    assert STAGES[name](spark, make_documents_df([]), corpus_dir).count() == 0


def test_pipeline_handles_empty_corpus(spark, corpus_dir):
    make_documents_df([]).write.parquet(f"{corpus_dir}/documents.parquet")
    assert (
        collect_rows(corpus_pipeline.run(spark, corpus_dir), "doc_id", "shard", "slot")
        == []
    )

import pytest
from pyspark.errors import AnalysisException

from ebbwatch.llm import cli
from tests.comparing import collect_rows
from tests.llm.corpus import make_documents_df, generate_text


def test_writes_query_output_and_fails_if_path_exists(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    make_documents_df([generate_text(1, 60), None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output = str(tmp_path / "verdicts")
    command = ["quality_verdicts", "--data-dir", str(tmp_path), "--output", output]
    cli.main(command)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(command)
    assert collect_rows(spark.read.parquet(output), "doc_id", "kept") == [
        (0, True),
        (1, False),
    ]

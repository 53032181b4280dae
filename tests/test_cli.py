"""End-to-end tests that run every CLI command in deployment order."""

from datetime import date

import pytest

from ebbwatch import cli
from ebbwatch.plans import archive, archive_sql, quality_sql
from ebbwatch.sources.capture import Capture
from ebbwatch.sources.database import in_process_database
from tests.building import event
from tests.comparing import assert_matches_sql, collect_rows


@pytest.fixture
def run(spark, odd_dir, tmp_path, monkeypatch, capsys):
    """Run a CLI command and return its stdout. ``@name`` is a placeholder for a path."""
    capture = Capture(spark, odd_dir)
    paths = {
        "@list": capture.replay_watchlist(),
        "@dumps": capture.replay_dumps(),
        "@pages": capture.replay_pages(),
        "@archive": capture.path("archive_events"),
        "@messages": capture.replay_topic().folder.path,
        "@stored": capture.path("stored_events"),
        "@capture": odd_dir,
    }
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setenv("EBBWATCH_DB_URL", in_process_database(spark).url)

    def run_command(command):
        cli.main(
            [
                paths.get(arg, arg.replace("@", f"{tmp_path}/"))
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_command


LAYER_ARGS = "--watchlist @list --bronze @bronze --weekly @weekly"


def test_archive_commands(spark, odd_dir, tmp_path, run):
    assert "watched_repos=11" in run(f"archive-rebuild --dumps @dumps {LAYER_ARGS}")
    run(
        "archive-load --landing @dumps --watchlist @list --bronze @loaded --checkpoint @progress"
    )
    run("features-build --bronze @loaded --weekly @rebuilt")
    run("features-publish --weekly @rebuilt --to db:repo_weekly_features")
    run("read --kind weekly --table db:repo_weekly_features --output @served")
    served_df = spark.read.parquet(str(tmp_path / "served"))
    assert_matches_sql(served_df, odd_dir, archive_sql.FEATURES_OF_DUMPS)
    assert "outcome" in run(f"archive-merge --dumps @dumps {LAYER_ARGS}")
    assert "rows_kept" in run(
        "archive-trim --bronze @bronze --as-of 2025-03-10 --days 7"
    )
    run("archive-trim --bronze @loaded --as-of 2025-03-10 --days 7")
    retained_df = spark.read.parquet(str(tmp_path / "loaded"))
    assert retained_df.agg({"event_date": "min"}).first()[0] == date(2025, 3, 3)
    run("archive-backfill --dumps @dumps --watchlist @list --raw db:raw_events")
    panels_output = run("panels --weekly db:repo_weekly_features --raw db:raw_events")
    assert all(f"{name}|" in panels_output for name in ["weeks", "top", "live"])


def test_merged_push_propagates_to_database_rebuild_and_alerts(spark, tmp_path, run):
    (tmp_path / "old.json").write_text(event(1, time="2025-02-25T00:00:00Z"))
    (tmp_path / "new.json").write_text(event(2, time="2025-03-04T00:00:00Z"))
    (tmp_path / "raw").mkdir()
    run(f"archive-rebuild --dumps @old.json {LAYER_ARGS}")
    run("features-publish --weekly @weekly --to db:served")
    run(f"archive-merge --dumps @new.json {LAYER_ARGS} --serve db:served")
    run("features-build --bronze @bronze --weekly @rebuilt")
    for table in ("db:served", "@rebuilt"):
        assert run(f"read --kind weekly --table {table}").count("acme/api") == 2
    run(
        "alert --bronze @bronze --raw @raw --watchlist @list --as-of 2025-03-10 --model @model "
        "--table @alerts"
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "alerts")), "activity_score"
    ) == [(1,)]
    refresh_command = (
        f"refresh --dumps @new.json {LAYER_ARGS} --as-of 2025-03-10 --model @model"
    )
    assert "previous_risk" in run(
        f"{refresh_command} --history @scores --table @changes"
    )
    assert "acme/api" in run("read --kind scores --table @scores")
    assert run("superseded --table @weekly").strip() == ""


def test_live_commands(run):
    run(f"archive-rebuild --dumps @dumps {LAYER_ARGS}")
    run("model-train --weekly @weekly --model @model")
    run(
        "relay --landing @pages --watchlist @list --topic @all --checkpoint @relay --batch-limit 2"
    )
    run("archive-replay --archive @archive --watchlist @list --topic @all")
    run("filter-repeats --topic @all --to @topic --checkpoint @filter")
    run(
        "ingest --topic @topic --raw @raw --quarantine @quarantine --checkpoint @ingest"
    )
    history_args = "--watchlist @list --bronze @bronze --as-of 2025-03-10"
    for kind, options in {
        "weekly": LAYER_ARGS,
        "windows": "--table @windows",
        "momentum": f"--table @momentum {history_args}",
        "feed": "--table @feed --raw @raw",
        "silences": "--table @silences",
        "risks": f"--table @risks --raw @raw --model @model {history_args}",
    }.items():
        run(f"live-{kind} --topic @topic --checkpoint @progress-{kind} {options}")
        assert "acme/api" in run(f"read --kind {kind} --table @{kind}")
    alert_command = (
        f"alert {history_args} --raw @raw --model @model --table @alerts --threshold 0"
    )
    assert "acme/api" in run(alert_command)


def test_model_commands(spark, tmp_path, run):
    run("query weekly_features --data-dir @capture --output @weekly")
    assert "balance" in run("model-tune --weekly @weekly --model @model")
    assert "chosen" in run(
        "model-threshold --weekly @weekly --model @other --min-precision 0.4"
    )
    assert "fold" in run("model-validate --weekly @weekly")
    assert "recall" in run("model-backtest --weekly @weekly --weeks 2")
    assert "gone/quiet" in run("model-explain --weekly @weekly --model @model")
    assert "acme/api" in run("model-forecast --weekly @weekly --weeks 2")
    assert "momentum_delta" in run("model-drift --weekly @weekly")
    run("model-score --weekly @weekly --model @model --table @scores")
    assert not spark.read.parquet(str(tmp_path / "scores")).isEmpty()


def test_query_writes_result_to_output_path(spark, odd_dir, tmp_path, run):
    run("query layer_counts --data-dir @capture --output @sizes")
    layer_counts_df = spark.read.parquet(str(tmp_path / "sizes"))
    assert_matches_sql(layer_counts_df, odd_dir, quality_sql.LAYER_SIZES)


def test_missing_input_exits_with_error_message(run, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(f"archive-rebuild --dumps @nowhere/*.json.gz {LAYER_ARGS}")
    assert exc_info.value.code == 1 and "no dump file at" in capsys.readouterr().err

"""End-to-end tests for every CLI command."""

import json

import pytest

from hooplake.catalog import QUERIES
from hooplake.cli import main
from hooplake.jobs.dashboard import read_charts
from hooplake.jobs.incremental import IncrementalBoxstats
from hooplake.jobs.upsert import read_current_lines
from tests.support import assert_rows, make_raw_df


def _run_cli(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def small_lake(small_delivery, tmp_path_factory):
    lake = tmp_path_factory.mktemp("lake")
    assert _run_cli("ingest", small_delivery, lake) == 0
    return lake


def test_refresh_and_dashboard(spark, small_delivery, tmp_path, capsys):
    assert (
        _run_cli("refresh", small_delivery, tmp_path / "lake", tmp_path / "table") == 0
    )
    assert "Owls" in capsys.readouterr().out
    assert _run_cli("dashboard", tmp_path / "table", tmp_path / "charts") == 0
    assert read_charts(spark, f"{tmp_path}/charts").count() == 4


def test_error_prints_one_message_and_exits_with_status_1(small_lake, tmp_path, capsys):
    command = ("load", small_lake, tmp_path / "table")
    assert [
        _run_cli(*command),
        _run_cli(*command),
        _run_cli(*command, "--overwrite"),
    ] == [0, 1, 0]
    assert "already exists" in capsys.readouterr().err
    assert _run_cli("ingest", tmp_path / "nothing", tmp_path / "lake") == 1
    assert (
        capsys.readouterr().err
        == f"hooplake: boxscore: {tmp_path}/nothing/boxscore.csv is missing\n"
    )


def test_convert(spark, small_delivery, tmp_path):
    assert (
        _run_cli(
            "convert",
            f"{small_delivery}/salaries.csv",
            "--schema",
            "salaries",
            "--target",
            tmp_path / "pay",
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/pay"), [("Ada", 2020, "Owls", "$1,000")]
    )


def test_update_commands(spark, small_lake, tmp_path):
    assert _run_cli("upsert", small_lake, tmp_path / "lines") == 0
    assert read_current_lines(spark, f"{tmp_path}/lines").count() == 1
    assert _run_cli("increment", "march", small_lake, tmp_path / "table") == 0
    assert IncrementalBoxstats(spark, f"{tmp_path}/table").read().count() == 1
    assert _run_cli("quarantine", small_lake, tmp_path / "split") == 0
    assert (tmp_path / "split" / "verdict=accepted").exists()
    assert (
        _run_cli("changes", small_lake, small_lake, "--output", tmp_path / "changes")
        == 0
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/changes").drop("table_name"), [(1, 0, 0)] * 6
    )


def test_append_and_compact(small_lake, tmp_path):
    assert [_run_cli("append", small_lake, tmp_path / "table") for _ in range(2)] == [
        0,
        0,
    ]
    assert _run_cli("compact", tmp_path / "table") == 0
    assert len(list(tmp_path.glob("table/team=Owls/*.parquet"))) == 1


def test_stream(spark, small_lake, tmp_path, capsys):
    make_raw_df(spark, "boxscore", {}).write.parquet(f"{tmp_path}/boxscore/monday")
    assert (
        _run_cli(
            "stream", "boxstats", tmp_path, tmp_path / "root", "--lake", small_lake
        )
        == 0
    )
    assert _run_cli("stream-result", "boxstats", tmp_path / "root") == 0
    assert "1990-03-04" in capsys.readouterr().out


def test_queries(spark, small_lake, tmp_path, capsys):
    assert _run_cli("queries") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert (
        _run_cli(
            "query",
            "career_duration_distribution",
            small_lake,
            "--output",
            tmp_path / "result",
        )
        == 0
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/result"), [(6, 1)])
    with pytest.raises(SystemExit, match="2"):
        _run_cli("query", "no_such_query", small_lake)

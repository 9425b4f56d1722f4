import inspect

from hooplake.llm import queries
from hooplake.llm.cli import COMMANDS, main
from tests.support import assert_rows, sample_lake_path, tuples


def test_every_query_is_registered_as_command():
    module_functions = [
        func
        for _, func in inspect.getmembers(queries, inspect.isfunction)
        if func.__module__ == queries.__name__
    ]
    assert {
        func
        for func in module_functions
        if "lake" in inspect.signature(func).parameters
    } == set(COMMANDS)


def test_prints_or_writes_result_without_overwriting(spark, tmp_path, capsys):
    lake = sample_lake_path("sf0.001")
    output = str(tmp_path / "verdicts")
    assert main(["url_verdicts", lake]) == 0 and "verdict" in capsys.readouterr().out
    assert [main(["url_verdicts", lake, "--output", output]) for _ in range(2)] == [
        0,
        1,
    ]
    assert_rows(spark.read.parquet(output), tuples(queries.url_verdicts(spark, lake)))


def test_reports_missing_table(spark, tmp_path, capsys):
    assert (
        main(["license_scan", str(tmp_path)]) == 1
        and "documents.parquet" in capsys.readouterr().err
    )

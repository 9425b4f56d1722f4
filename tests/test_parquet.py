import pytest

from hooplake.sources.files import Location
from hooplake.sources.parquet import OVERWRITE_MODE, REPLACED, write_parquet
from tests.support import SPARK_ERRORS, assert_rows


@pytest.fixture
def table(spark, tmp_path) -> str:
    path = str(tmp_path / "numbers")
    write_parquet(spark.range(2), path, OVERWRITE_MODE)
    return path


def test_write_fails_by_default_if_table_exists(spark, table):
    with pytest.raises(SPARK_ERRORS):
        write_parquet(spark.range(5), table)
    assert_rows(spark.read.parquet(table), [(0,), (1,)])


def test_overwrite_can_read_from_target_and_keeps_backup(spark, table, tmp_path):
    write_parquet(
        spark.read.parquet(table).selectExpr("id + 7 AS id"), table, OVERWRITE_MODE
    )
    assert_rows(spark.read.parquet(table), [(7,), (8,)])
    (backup_path,) = (tmp_path / REPLACED).glob("numbers-*/*")
    assert_rows(spark.read.parquet(str(backup_path)), [(0,), (1,)])


def test_failed_write_preserves_table_and_cleans_up(spark, table, tmp_path):
    with pytest.raises(SPARK_ERRORS):
        write_parquet(
            spark.range(0, 9, 1, 1).where("assert_true(id < 8) IS NULL"),
            table,
            OVERWRITE_MODE,
        )
    assert_rows(spark.read.parquet(table), [(0,), (1,)])
    assert list((tmp_path / REPLACED).iterdir()) == []


def test_failed_swap_restores_original_table(spark, table, monkeypatch):
    original_move = Location.move

    def fail_on_new_table(source: Location, target: Location) -> None:
        if source.name == "new":
            raise OSError("cannot move")
        original_move(source, target)

    monkeypatch.setattr(Location, "move", fail_on_new_table)
    with pytest.raises(OSError):
        write_parquet(spark.range(5), table, OVERWRITE_MODE)
    assert_rows(spark.read.parquet(table), [(0,), (1,)])

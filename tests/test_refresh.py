"""Tests for the ingest, load and monthly refresh jobs: published output, input validation and recovery."""

import shutil

import pytest
from pyspark.errors import AnalysisException
from hooplake.errors import (
    InvalidArgument,
)
from hooplake.jobs.load import OVERWRITE_MODE, load_boxstats, read_boxstats
from hooplake.sources.lake import lake_write, read_lake, read_table
from tests.support import export_csv_delivery, make_raw_df


@pytest.fixture(scope="module")
def delivery(spark, awkward_lake, tmp_path_factory) -> str:
    return export_csv_delivery(
        read_lake(spark, awkward_lake), tmp_path_factory.mktemp("delivery")
    )


def test_load_rejects_missing_columns_and_append_mode(spark, tmp_path):
    lake = f"{tmp_path}/lake"
    target = tmp_path / "table"
    lake_write(make_raw_df(spark, "boxscore", {}).drop("FTA"), lake, "boxscore")
    lake_write(make_raw_df(spark, "player_info", {}), lake, "player_info")
    with pytest.raises(AnalysisException, match="FTA"):
        load_boxstats(spark, lake, str(target))
    lake_write(make_raw_df(spark, "boxscore", {}), lake, "boxscore")
    with pytest.raises(InvalidArgument, match="append"):
        load_boxstats(spark, lake, str(target), "append")
    assert not target.exists()


def test_overwrite_rejects_folder_with_unrelated_files(spark, awkward_lake, tmp_path):
    (tmp_path / "report.txt").write_text("precious")
    with pytest.raises(InvalidArgument, match="report.txt"):
        load_boxstats(spark, awkward_lake, str(tmp_path), OVERWRITE_MODE)
    assert [path.name for path in tmp_path.iterdir()] == ["report.txt"]

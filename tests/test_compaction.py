"""Tests for appending to the boxstats table and compacting the resulting small files."""

import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hooplake.errors import IncompleteTable, RunInProgress
from hooplake.jobs.compaction import (
    STAGE_MERGED,
    STAGE_SWAPPED_PREFIX,
    compact_boxstats,
    summarize_team_partitions,
)
from hooplake.jobs.load import append_boxstats, read_boxstats
from hooplake.sources.lake import read_tables
from tests.support import (
    SimulatedCrash,
    list_data_files,
    deal,
    make_raw_df,
    make_crash_listener,
)


@pytest.fixture(scope="module")
def appended(spark, awkward_lake, tmp_path_factory) -> Path:
    target = tmp_path_factory.mktemp("appended") / "table"
    boxscore_df, player_info_df = read_tables(
        spark, awkward_lake, "boxscore", "player_info"
    )
    for batch_df in deal(boxscore_df, 3):
        append_boxstats(batch_df, player_info_df, str(target))
    return target


@pytest.fixture
def target(appended, tmp_path) -> str:
    return str(shutil.copytree(appended, tmp_path / "table"))


def test_partially_swapped_table_rejects_reads_and_appends(spark, awkward_lake, target):
    with pytest.raises(SimulatedCrash):
        compact_boxstats(
            spark, target, on_stage=make_crash_listener(STAGE_SWAPPED_PREFIX)
        )
    with pytest.raises(IncompleteTable):
        read_boxstats(spark, target)
    with pytest.raises(IncompleteTable):
        append_boxstats(
            make_raw_df(spark, "boxscore", {}),
            make_raw_df(spark, "player_info"),
            target,
        )


def test_compaction_preserves_rows_appended_after_crash(spark, target):
    initial_count = read_boxstats(spark, target).count()
    with pytest.raises(SimulatedCrash):
        compact_boxstats(spark, target, on_stage=make_crash_listener(STAGE_MERGED))
    append_boxstats(
        make_raw_df(spark, "boxscore", {}), make_raw_df(spark, "player_info"), target
    )

    def assert_concurrent_append_fails(_):
        with pytest.raises(RunInProgress):
            append_boxstats(
                make_raw_df(spark, "boxscore", {}),
                make_raw_df(spark, "player_info"),
                target,
            )

    compact_boxstats(spark, target, on_stage=assert_concurrent_append_fails)
    assert read_boxstats(spark, target).count() == initial_count + 1


def test_compaction_is_idempotent_and_splits_oversized_files(spark, target):
    compact_boxstats(spark, target)
    compacted_files = list_data_files(target)
    compact_boxstats(spark, target)
    assert list_data_files(target) == compacted_files

    compact_boxstats(spark, target, file_rows=40)
    row_counts = {
        file: pq.read_metadata(file).num_rows for file in list_data_files(target)
    }
    assert (
        max(row_counts.values()) <= 80
        and max(Counter(file.parent for file in row_counts).values()) > 1
    )
    assert (
        summarize_team_partitions(spark, target)
        .where("files > ceil(row_count / 20)")
        .isEmpty()
    )

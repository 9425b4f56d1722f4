"""Tests for table storage, scratch space, journals and leases."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hooplake.errors import ConcurrentUpdate
from hooplake.parallel import run_in_parallel
from hooplake.scratch import (
    IterationCheckpointer,
    materialize,
    create_scratch_folder,
    temporary_scratch,
)
from hooplake.sources import partitioned
from hooplake.sources.files import Location
from hooplake.sources.lake import lake_write, parquet_scan
from hooplake.sources.partitioned import partitioned_scan, partitioned_sorted_sink
from hooplake.sources.versioned import BatchTable, VersionStore
from tests.awkward import EDGE_CASE_TEAMS, TEAMS
from tests.support import SPARK_ERRORS, assert_rows, make_df, settings

SCHEMA = "team STRING, points INT"


def _write_partitioned_sorted(df, path, **options):
    partitioned_sorted_sink(
        df, str(path), "team", [F.desc_nulls_last("points")], **options
    )


@pytest.mark.parametrize("ascii_only", [False, True])
def test_partitioned_write_round_trips_and_sorts_each_file(
    spark, tmp_path, monkeypatch, ascii_only
):
    if ascii_only:
        monkeypatch.setattr(partitioned, "_takes_any_name", lambda *_: False)
    teams = [
        *TEAMS,
        *EDGE_CASE_TEAMS,
        "a\0b",
        "*" * 83,
        "*" * 84,
        "é" * 41,
        "x" * 500 + "a",
        "x" * 500 + "b",
    ]
    rows = [(team, points) for team in teams for points in (3, None, 40, -1, 3)]
    _write_partitioned_sorted(
        make_df(spark, rows, SCHEMA).repartition(4), tmp_path / "table"
    )
    assert_rows(partitioned_scan(spark, f"{tmp_path}/table", SCHEMA, "team"), rows)
    files = list(tmp_path.glob("table/team=*/*.parquet"))
    assert len(files) == len(teams)
    assert not ascii_only or all(file.parent.name.isascii() for file in files)
    for file in map(pq.ParquetFile, files):
        assert file.read()["points"].to_pylist() == [40, 3, 3, -1, None]
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize(
    "owls_points", ["hash(id)", "7"], ids=["different rows", "copies"]
)
def test_skewed_partition_is_written_by_multiple_tasks(
    spark, tmp_path, monkeypatch, owls_points
):
    monkeypatch.setattr(partitioned, "MAX_TASK_ROWS", 16_000)
    row_expr = f"inline(array(if(id % 3 = 0, ('Owls', {owls_points}), (string(id % 20), hash(id)))))"
    _write_partitioned_sorted(
        spark.range(0, 192_000, 1, 128).selectExpr(row_expr).toDF("team", "points"),
        tmp_path / "table",
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("table/team=Owls/*.parquet")
    ]
    assert sum(row_counts) == 64_000
    assert len(row_counts) >= 4 and max(row_counts) < 24_000


def test_overwrite_is_opt_in_and_replaces_all_partitions(spark, tmp_path):
    path = f"{tmp_path}/table"
    elks_df = make_df(spark, [("Elks", 2)], SCHEMA)
    _write_partitioned_sorted(make_df(spark, [("Owls", 1)], SCHEMA), path)
    with pytest.raises(AnalysisException, match="already exists"):
        _write_partitioned_sorted(elks_df, path)
    assert_rows(partitioned_scan(spark, path, SCHEMA, "team"), [("Owls", 1)])
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        _write_partitioned_sorted(elks_df, path, mode="overwrite")
    assert_rows(partitioned_scan(spark, path, SCHEMA, "team"), [("Elks", 2)])


def test_lake_write_overwrites_and_scan_selects_columns(spark, tmp_path):
    for points in (1, 2):
        lake_write(make_df(spark, [("Owls", points)], SCHEMA), str(tmp_path), "scores")
    assert_rows(parquet_scan(spark, str(tmp_path), "scores", ["points"]), [(2,)])
    with pytest.raises(AnalysisException, match="rebounds"):
        parquet_scan(spark, str(tmp_path), "scores", ["rebounds"])


def test_batches_upsert_by_key_and_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(BatchTable, "FOLD", 2)
    table = BatchTable(spark, str(tmp_path), SCHEMA, keys=["team"])
    expected = {}
    assert_rows(table.read(), [])
    for points, team in enumerate(["Owls", None, "Elks", None, "Owls", "Hens", "Owls"]):
        table.apply(make_df(spark, [(team, points)] * 2, SCHEMA))
        expected[team] = points
        assert_rows(table.read(), [*expected.items()] * 2)
    assert len(VersionStore(spark, str(tmp_path)).latest().paths) == 3
    table.compact()
    assert_rows(table.history(), [*expected.items()] * 2)


def test_replayed_and_failed_batches_leave_table_unchanged(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    df = make_df(spark, [("Owls", 1)], SCHEMA)
    for batch_id in (0, 1, 1, 0):
        table.apply(df, batch_id)
    with pytest.raises(SPARK_ERRORS):
        table.apply(
            df.repartition(2).withColumn("points", F.raise_error("lost").cast("int")), 2
        )
    assert_rows(table.read(), [("Owls", 1)] * 2)


def test_batch_based_on_stale_version_is_rejected(spark, tmp_path):
    first_writer, second_writer = (
        BatchTable(spark, str(tmp_path), SCHEMA, keys=["team"]) for _ in range(2)
    )
    first_writer.apply(make_df(spark, [("Owls", 1)], SCHEMA))
    with pytest.raises(ConcurrentUpdate):
        second_writer.apply(make_df(spark, [("Owls", 2)], SCHEMA))
    assert_rows(
        BatchTable(spark, str(tmp_path), SCHEMA, keys=["team"]).read(), [("Owls", 1)]
    )


@pytest.mark.parametrize("recent", ["1", ""], ids=["lagging", "half written"])
def test_latest_version_tolerates_stale_or_incomplete_hint_file(
    spark, tmp_path, recent
):
    versions = VersionStore(spark, str(tmp_path))
    for path in ("first", "second", "third"):
        versions.commit(versions.latest(), [path])
    Location(spark, f"{tmp_path}/versions/recent").write_text(recent)
    assert versions.latest().paths == ["third"]


def test_materialize_writes_to_shared_scratch_folder(spark):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    (file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert spark.sparkContext.getCheckpointDir() == checkpoint_dir
    assert (spark.conf.get("spark.checkpoint.dir", None) or "hooplake-") in file


def test_temporary_scratch_removes_only_folders_created_in_scope(spark):
    outer = Location(spark, create_scratch_folder(spark))
    with temporary_scratch(spark):
        inner = Location(spark, create_scratch_folder(spark))
        assert inner.exists()
    assert outer.exists() and not inner.exists()


def test_checkpointer_retains_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer(spark)
    folders = []
    for _ in range(3):
        with checkpointer.next():
            folders.append(Location(spark, create_scratch_folder(spark)))
            assert all(folder.exists() for folder in folders[-2:])
    assert [folder.exists() for folder in folders] == [False, False, True]


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    lock_file = Location(spark, f"{tmp_path}/prize")
    with ThreadPoolExecutor(8) as pool:
        acquired = list(pool.map(lock_file.claim, map(str, range(8))))
    assert acquired.count(True) == 1
    assert lock_file.read_text() == str(acquired.index(True))


def test_pending_jobs_are_skipped_after_failure(spark):
    started = []

    def run_job(number):
        started.append(number)
        return 1 / number

    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [1, 0, 2], run_job, at_once=1)
    assert started == [1, 0]

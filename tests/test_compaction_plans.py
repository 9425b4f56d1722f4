"""Compaction balances work across tasks, and its report aggregates each row only once."""

from pyspark.sql import functions as F

from hooplake.jobs.compaction import summarize_team_partitions
from hooplake.jobs.load import append_boxstats
from hooplake.sources.partitioned import compact_partitions
from tests.support import assert_rows, list_data_files, get_physical_plan, make_raw_df


def test_compaction_uses_one_task_per_full_output_file(spark, tmp_path):
    df = spark.range(0, 1000, 1, 2).selectExpr("id", "concat('Team ', id % 10) AS team")
    df.write.parquet(f"{tmp_path}/table", partitionBy="team")
    compact_partitions(
        spark,
        f"{tmp_path}/table",
        f"{tmp_path}/merged",
        df.schema.toDDL(),
        "team",
        [F.desc("id")],
        100,
    )
    task_ids = [
        file.name.split("-")[1] for file in list_data_files(tmp_path / "merged")
    ]
    assert len(task_ids) == len(set(task_ids)) == 10


def test_partition_summary_counts_files_without_expand(spark, tmp_path):
    append_boxstats(
        make_raw_df(spark, "boxscore", {}, {"teamName": None}),
        make_raw_df(spark, "player_info", {}),
        f"{tmp_path}/table",
    )
    summary_df = summarize_team_partitions(spark, f"{tmp_path}/table")
    assert "Expand" not in get_physical_plan(summary_df)
    assert_rows(
        summary_df.select("team", "row_count", "files"), [("Owls", 1, 1), (None, 1, 1)]
    )

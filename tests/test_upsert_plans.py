"""Verify that the physical plans for upserts and subsequent reads avoid unnecessary shuffles and sorts."""

import re

from hooplake.jobs.upsert import (
    resolve_latest_versions,
    upsert_boxscore,
    read_current_lines,
    get_latest_versions_table,
)
from tests.support import assert_rows, get_physical_plan, make_raw_df, settings


def test_incoming_batch_is_sorted_once(spark, tmp_path):
    latest_df = resolve_latest_versions(
        get_latest_versions_table(spark, str(tmp_path)).history(),
        make_raw_df(spark, "boxscore", {}, {}),
    )
    assert len(re.findall(r"\bSort ", get_physical_plan(latest_df))) == 1


def test_unchanged_lines_are_read_without_shuffle(spark, tmp_path):
    upsert_boxscore(make_raw_df(spark, "boxscore", {}, {"game_id": 2}), str(tmp_path))
    upsert_boxscore(make_raw_df(spark, "boxscore", {"PTS": "4"}), str(tmp_path))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        lines_df = read_current_lines(spark, str(tmp_path))
        assert not re.search(
            r"\bExchange ", get_physical_plan(lines_df).partition("FileScan")[0]
        )
        assert_rows(lines_df.select("game_id", "PTS"), [(1, 4), (2, 0)])

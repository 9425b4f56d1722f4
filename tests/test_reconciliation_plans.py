"""Tests for reconciliation plans. Few games have play-by-play data, so most box score lines need no shuffle."""

import re

from hooplake.quality.reconciliation import reconcile_shots
from tests.support import assert_rows, get_physical_plan, make_raw_df, settings


def test_games_without_play_data_are_filtered_before_shuffle(spark, tmp_path):
    make_raw_df(spark, "boxscore", {}, {"game_id": 2, "PTS": "9"}).write.parquet(
        f"{tmp_path}/lines"
    )
    plays = make_raw_df(
        spark, "play_data", *[{"description": "Ada makes free throw"}] * 2
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = reconcile_shots(spark.read.parquet(f"{tmp_path}/lines"), plays)
        plan_above_scan = get_physical_plan(result).partition("FileScan")[0]
        assert "BroadcastHashJoin" in re.split(r"\bExchange ", plan_above_scan)[-1]
        assert_rows(
            result.select("game_id", "player", "box_points", "play_points"),
            [(1, "Ada", 0, 1)],
        )

"""Player baselines are added to box score lines without an extra shuffle, except for skewed player keys."""

from hooplake.models import anomalies
from tests.support import assert_rows, get_physical_plan, make_raw_df, tuples


def test_window_baselines_add_no_shuffle_and_match_join_baselines(spark):
    names = ("Ada", "Ben", None)
    rows = (
        {"game_id": game, "playerName": name, "TRB": str(game)}
        for game in range(1, 5)
        for name in names
    )
    games_df = make_raw_df(
        spark, "games", {}, {"game_id": 2}, {"game_id": 3, "seasonStartYear": 2021}
    )
    lines_df = anomalies._get_valid_lines(
        make_raw_df(spark, "boxscore", *rows), games_df
    ).ordinary
    baselines_df = anomalies._add_baselines_by_window(lines_df)
    assert get_physical_plan(baselines_df).count("Exchange ") == get_physical_plan(
        lines_df
    ).count("Exchange ")
    assert_rows(
        baselines_df,
        tuples(
            anomalies._add_baselines_by_join(lines_df).select(*baselines_df.columns)
        ),
    )
    assert_rows(
        baselines_df.where("player = 'Ada' AND game_id = 1").select(
            "season_TRB", "career_TRB"
        ),
        [(3, 10)],
    )

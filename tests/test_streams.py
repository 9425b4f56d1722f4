"""Verify that streaming results match batch results regardless of micro-batch boundaries or failure points."""

import shutil
from datetime import date, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hooplake.errors import InvalidArgument
from hooplake.plans.boxscore import clean_boxscore, current_lines
from hooplake.plans.boxstats import player_boxstats
from hooplake.plans.metrics import player_metrics
from hooplake.sources.csv import csv_write
from hooplake.sources.lake import read_lake
from hooplake.sources.versioned import VersionStore
from hooplake.streaming.catalog import STREAMS
from hooplake.streaming.results import read_pending_lines
from hooplake.streaming.scoreboard import compute_score_swings, build_scoreboard
from hooplake.streaming.totals import weekly_scrape_counts
from tests.support import NOON, assert_rows, deal, make_raw_df, tuples


def _aggregate_team_totals(boxscore, **_):
    return (
        current_lines(boxscore)
        .groupBy("game_id", "team")
        .agg(F.count("*"), *map(F.sum, ["PTS", "FG3", "FG3A"]))
    )


def _join_boxscore_with_games(boxscore, games, **_):
    margin = "CASE team WHEN homeTeam THEN pointsHome - pointsAway WHEN awayTeam THEN pointsAway - pointsHome END"
    return (
        clean_boxscore(boxscore, keep=["scrapedAt"])
        .join(games.withColumnRenamed("scrapedAt", "listedAt"), "game_id")
        .where("abs(scrapedAt - listedAt) <= INTERVAL 7 DAYS")
        .selectExpr("game_id", "team", "player", "PTS", "gameDate", margin)
    )


BATCH_EQUIVALENTS = {
    "boxstats": lambda boxscore, player_info, **_: player_boxstats(
        boxscore, player_info
    ),
    "distinct_lines": lambda boxscore, **_: clean_boxscore(boxscore).distinct(),
    "player_metrics": lambda boxscore, **_: player_metrics(clean_boxscore(boxscore)),
    "scrape_monitor": lambda boxscore, **_: weekly_scrape_counts(boxscore),
    "team_totals": _aggregate_team_totals,
    "lines_with_results": _join_boxscore_with_games,
    "scoreboard": lambda play_data, games, **_: build_scoreboard(
        compute_score_swings(play_data, games)
    ),
}


def _land_feed_batches(tables, feeds, landing_dir, num_batches):
    """Write the next batch of each feed to the landing directory, then yield the batch index."""
    batches_by_table = {table: deal(tables[table], num_batches) for table in feeds}
    for batch_id in range(num_batches):
        for table in feeds:
            batches_by_table[table][batch_id].coalesce(1).write.parquet(
                f"{landing_dir}/{table}/{batch_id}"
            )
        yield batch_id


@pytest.mark.parametrize("name", STREAMS)
def test_batch_replay_is_idempotent(spark, awkward_lake, tmp_path, name):
    stream = STREAMS[name]
    tables = read_lake(spark, awkward_lake)
    root = tmp_path / "root"
    for batch_id in _land_feed_batches(tables, stream.feeds, tmp_path, 3):
        stream.follow(spark, str(tmp_path), str(root), awkward_lake).awaitTermination()
        if batch_id == 1:
            # Simulate a crash after the batch is written but before it is committed to the checkpoint.
            for commit_file in root.glob("checkpoint/commits/*1*"):
                commit_file.unlink()
    assert_rows(
        stream.read(spark, str(root)), tuples(BATCH_EQUIVALENTS[name](**tables))
    )


@pytest.mark.parametrize("name", ["team_totals", "lines_with_results", "scoreboard"])
def test_recovers_from_failure_between_table_commits(
    spark, awkward_lake, tmp_path, monkeypatch, name
):
    original_commit = VersionStore.commit
    failed_tables = set()

    def fail_once_per_table(store, *args, **kwargs):
        if store.data not in failed_tables:
            failed_tables.add(store.data)
            raise InterruptedError
        return original_commit(store, *args, **kwargs)

    monkeypatch.setattr(VersionStore, "commit", fail_once_per_table)
    stream = STREAMS[name]
    tables = read_lake(spark, awkward_lake)
    root = f"{tmp_path}/root"
    for _ in _land_feed_batches(tables, stream.feeds, tmp_path, 2):
        failed_tables.clear()
        for attempt in count(1):
            try:
                stream.follow(
                    spark, str(tmp_path), root, awkward_lake
                ).awaitTermination()
                break
            except StreamingQueryException:
                assert len(failed_tables) == attempt
        assert len(failed_tables) > 1
    assert_rows(stream.read(spark, root), tuples(BATCH_EQUIVALENTS[name](**tables)))


def test_resolved_lines_are_evicted_from_pending_table(spark, tmp_path):
    stream = STREAMS["lines_with_results"]
    root = f"{tmp_path}/root"
    num_batches = 10
    for batch_id in range(num_batches):
        make_raw_df(spark, "boxscore", *[{"game_id": batch_id + 1}] * 3).coalesce(
            1
        ).write.parquet(f"{tmp_path}/boxscore/{batch_id}")
        make_raw_df(spark, "games", {"game_id": batch_id}).coalesce(1).write.parquet(
            f"{tmp_path}/games/{batch_id}"
        )
        stream.follow(spark, str(tmp_path), root).awaitTermination()
    assert_rows(
        read_pending_lines(spark, root)
        .select("game_id")
        .where("game_id < 8 OR game_id = 10"),
        [(10,)] * 3,
    )
    assert_rows(
        stream.read(spark, root).select("game_id"),
        [(game_id,) for game_id in range(1, num_batches)] * 3,
    )


def test_running_stream_ingests_new_csv_files(spark, tmp_path):
    stream = STREAMS["player_metrics"]
    landing_dir = tmp_path / "boxscore"
    landing_dir.mkdir()
    query = stream.follow(
        spark,
        str(tmp_path),
        f"{tmp_path}/root",
        every="100 milliseconds",
        file_format="csv",
    )
    try:
        for points, expected_avg in [("10", 10.0), ("20", 15.0)]:
            csv_write(
                make_raw_df(spark, "boxscore", {"PTS": points}), f"{tmp_path}/{points}"
            )
            shutil.move(tmp_path / points, landing_dir)
            query.processAllAvailable()
            assert_rows(
                stream.read(spark, f"{tmp_path}/root").select("player", "avg_points"),
                [("Ada", expected_avg)],
            )
    finally:
        query.stop()


def test_correction_can_reassign_team_or_remove_game_totals(spark, tmp_path):
    stream = STREAMS["team_totals"]
    steps = [
        ({}, [("Owls",)]),
        ({"teamName": "Elks"}, [("Elks",)]),
        ({"MP": "Did Not Play"}, []),
    ]
    for day, (overrides, expected_teams) in enumerate(steps):
        batch_df = make_raw_df(
            spark, "boxscore", overrides | {"scrapedAt": NOON + timedelta(day)}
        )
        batch_df.write.parquet(f"{tmp_path}/boxscore/{day}")
        stream.follow(spark, str(tmp_path), f"{tmp_path}/root").awaitTermination()
        assert_rows(
            stream.read(spark, f"{tmp_path}/root").select("team"), expected_teams
        )


def test_stream_with_static_table_requires_lake_path(spark, tmp_path):
    with pytest.raises(InvalidArgument, match="player_info"):
        STREAMS["boxstats"].follow(spark, str(tmp_path), f"{tmp_path}/root")


def test_scoreboard(spark):
    scores = {
        1: ("Owls", 2),
        2: ("Elks", 2),
        3: ("Owls", 2),
        6: ("Elks", 3),
        7: ("Hens", 3),
        8: ("Elks", 3),
    }
    plays = [
        {
            "playNo": play_no,
            "teamName": team,
            "description": f"Ada makes {points}-pt shot from 9 ft",
        }
        for play_no, (team, points) in scores.items()
    ]
    swings_df = compute_score_swings(
        make_raw_df(spark, "play_data", *plays, *plays, {"game_id": 2}),
        make_raw_df(spark, "games", {}),
    )
    assert_rows(build_scoreboard(swings_df), [(1, 4, 8, 1, 4, 8, 2)])


def test_weeks_begin_on_monday(spark):
    monday = NOON.replace(day=4, hour=0)
    sunday_rows = [
        {"scrapedAt": monday - timedelta(microseconds=1), "teamName": team}
        for team in ("", None)
    ]
    malformed_rows = [
        {"scrapedAt": monday} | overrides
        for overrides in ({"MP": None}, {"MP": "35"}, {"MP": "DNP", "PTS": "n/a"})
    ]
    assert_rows(
        weekly_scrape_counts(
            make_raw_df(spark, "boxscore", *sunday_rows, *malformed_rows)
        ),
        [
            (date(2020, 12, 28), None, 2, 0, 0, 0),
            (date(2021, 1, 4), "Owls", 3, 1, 2, 1),
        ],
    )

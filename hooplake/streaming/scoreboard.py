"""A live scoreboard built from a stream with duplicate and out-of-order plays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hooplake.operators.groups import Groups
from hooplake.operators.joins import lookup_join, sharing_key
from hooplake.operators.sequences import (
    previous_non_null,
    running_sum,
    with_running_aggregates,
)
from hooplake.plans.games import select_by_side
from hooplake.plans.plays import parse_plays
from hooplake.sources.versioned import BatchTable
from hooplake.streaming.feeds import start_foreach_batch


def compute_score_swings(play_data: DataFrame, games: DataFrame) -> DataFrame:
    """Compute `swing`, the change in home margin, for each play of a game in `games`. Away points are negative."""
    swing = F.coalesce(select_by_side(1, -1), F.lit(0)) * F.col("points")
    plays = lookup_join(
        parse_plays(play_data),
        games.select("game_id", "homeTeam", "awayTeam"),
        "game_id",
        "inner",
    )
    return plays.select("game_id", "play_no", swing.alias("swing")).distinct()


def build_scoreboard(swings: DataFrame) -> DataFrame:
    """Deduplicate plays and compute each game's score, lead changes, largest lead and missing play count."""
    swing, lead = F.col("swing"), F.col("lead")
    is_home_leading = F.when(lead != 0, lead > 0)
    game_groups = Groups.of(swings, ["game_id"]).transform(lambda df: df.distinct())
    plays = with_running_aggregates(
        game_groups,
        ["game_id"],
        ["play_no"],
        {"lead": running_sum(swing)},
        {"last_leader": previous_non_null(is_home_leading)},
    )
    return (
        plays.rows()
        .groupBy("game_id")
        .agg(
            F.sum(F.greatest(swing, F.lit(0))).alias("home_points"),
            F.sum(F.greatest(-swing, F.lit(0))).alias("away_points"),
            F.count_if(is_home_leading != F.col("last_leader")).alias("lead_changes"),
            F.max(F.abs(lead)).alias("largest_lead"),
            F.max("play_no").alias("last_play_no"),
            (
                F.max("play_no").cast("bigint") - F.min("play_no") + 1 - F.count("*")
            ).alias("missing_plays"),
        )
    )


def _swings_table(spark: SparkSession, root: str) -> BatchTable:
    schema = "game_id BIGINT, play_no INT, swing INT"
    return BatchTable(spark, f"{root}/swings", schema, sort_by="game_id")


def _scoreboard_table(spark: SparkSession, root: str) -> BatchTable:
    schema = """
        game_id BIGINT, home_points BIGINT, away_points BIGINT, lead_changes BIGINT, largest_lead BIGINT,
        last_play_no INT, missing_plays BIGINT"""
    return BatchTable(spark, f"{root}/scoreboard", schema, keys=["game_id"])


def start_scoreboard(
    play_data: DataFrame, games: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the scoreboard for the static `games` table.

    A late play changes every subsequent lead, so each batch recomputes its games from their stored plays.
    """

    def update_scoreboard(batch_df: DataFrame, batch_id: int) -> None:
        swings_table = _swings_table(batch_df.sparkSession, root)
        with sharing_key(batch_df, "game_id") as filter_to_batch_games:
            swings_table.apply(
                compute_score_swings(batch_df, filter_to_batch_games(games)), batch_id
            )
            _scoreboard_table(batch_df.sparkSession, root).apply(
                build_scoreboard(filter_to_batch_games(swings_table.read())), batch_id
            )

    return start_foreach_batch(play_data, update_scoreboard, root, every)


def read_scoreboard(spark: SparkSession, root: str) -> DataFrame:
    """Read the scoreboard, which has one row per game with at least one play."""
    return _scoreboard_table(spark, root).read()

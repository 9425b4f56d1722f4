"""Shooting reports from play-by-play data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.functions.numbers import band_start, ratio_of_sums
from hooplake.operators.sequences import running_sum, with_running_aggregates
from hooplake.plans.plays import events_by_game, play_events
from hooplake.scratch import materialize

# A clutch play occurs in the last five minutes of the fourth period or overtime, with the score within five points.
CLUTCH_PERIOD = 4
CLUTCH_SECONDS = 300
CLUTCH_MARGIN = 5


def compute_accuracy_by_distance(
    play_data: DataFrame, bucket_width_feet: int = 5
) -> DataFrame:
    """Compute per-player and overall accuracy for each shot value and distance bucket."""
    is_made = F.col("points") > 0
    bucket_keys = ["shot_value", "feet_from"]
    player_stats = materialize(
        play_events(play_data, kinds=["shot"])
        .withColumn("feet_from", band_start(F.col("feet"), bucket_width_feet))
        .groupBy("player", *bucket_keys)
        .agg(
            F.count("*").alias("attempted"),
            F.count_if(is_made).alias("made"),
            F.count_if(is_made & F.isnotnull("other_player")).alias("assisted"),
            (F.count_if(is_made) / F.count("*")).alias("accuracy"),
        )
    )
    overall_stats = player_stats.groupBy(*bucket_keys).agg(
        ratio_of_sums("made", "attempted").alias("overall_accuracy")
    )
    # Safe to broadcast: two shot values and distances of up to three digits give at most 2,000 rows.
    return player_stats.join(F.broadcast(overall_stats), bucket_keys).select(
        *player_stats.columns, "overall_accuracy"
    )


def compute_clutch_scoring(play_data: DataFrame) -> DataFrame:
    """Compute each player's scoring and three-point shooting late in close games."""
    points = F.col("points")
    attempts = events_by_game(play_data, kinds=["shot", "free_throw"])
    attempts = attempts.select(
        "game_id",
        "play_no",
        "period",
        "seconds_left",
        "team",
        "player",
        "shot_value",
        points,
    )
    attempts = with_running_aggregates(
        attempts, ["game_id"], ["play_no"], {"all_points": running_sum(points)}
    )
    attempts = with_running_aggregates(
        attempts, ["game_id", "team"], ["play_no"], {"own_points": running_sum(points)}
    ).rows()

    margin_before = 2 * F.col("own_points") - F.col("all_points") - points
    is_late_game = (F.col("period") >= CLUTCH_PERIOD) & (
        F.col("seconds_left") <= CLUTCH_SECONDS
    )
    is_three_pointer = F.col("shot_value") == 3
    return (
        attempts.where(is_late_game & (F.abs(margin_before) <= CLUTCH_MARGIN))
        .groupBy("player")
        .agg(
            F.count_distinct("game_id").alias("games"),
            F.count("*").alias("attempts"),
            F.sum(points).alias("points"),
            F.count_if(is_three_pointer).alias("threes_attempted"),
            F.count_if(is_three_pointer & (points > 0)).alias("threes_made"),
        )
    )

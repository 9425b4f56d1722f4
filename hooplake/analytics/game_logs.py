"""Game-by-game player reports. Players with the same name share a key, so a single game log can be very large."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.operators.groups import Groups
from hooplake.operators.sequences import (
    RunningAggregate,
    preceding_max,
    previous_non_null,
    running_count,
    running_sum,
    with_running_aggregates,
    with_rolling_aggregates,
)
from hooplake.operators.skew import get_max_group_rows
from hooplake.plans.games import get_dated_lines


def _scan_player_games(
    stat_lines: Groups, *steps: Mapping[str, RunningAggregate]
) -> Groups:
    return with_running_aggregates(
        stat_lines, ["player"], ["game_date", "game_id"], *steps
    )


def build_game_log(boxscore: DataFrame, games: DataFrame) -> DataFrame:
    """Return each dated stat line with the player's game number and days since their previous game."""
    game_date = F.col("game_date")
    game_log = _scan_player_games(
        get_dated_lines(boxscore, games),
        {"game_number": running_count(), "last_played": previous_non_null(game_date)},
    )
    return (
        game_log.rows()
        .withColumn("days_since_last", F.datediff(game_date, "last_played"))
        .drop("last_played")
    )


def compute_rolling_form(
    boxscore: DataFrame, games: DataFrame, window_size: int = 10
) -> DataFrame:
    """Compute rolling stats over `window_size` games, cumulative points and a career-high flag per player and game."""
    points = F.col("PTS")
    stat_lines = get_dated_lines(boxscore, games).select(
        "player", "game_id", "game_date", "PTS", "FG3", "FG3A"
    )
    cumulative_stats = _scan_player_games(
        stat_lines,
        {
            "game_number": running_count(),
            "points_to_date": running_sum(points),
            "old_high": preceding_max(points),
        },
    )
    rolling_aggs = {
        "recent_avg_points": F.avg(points),
        "made": F.sum("FG3"),
        "attempted": F.sum("FG3A"),
    }
    block_size = get_max_group_rows(boxscore.sparkSession)
    rolling_stats = cumulative_stats.transform(
        lambda df: with_rolling_aggregates(
            df, ["player"], "game_number", window_size, rolling_aggs, block_size
        )
    )
    return rolling_stats.rows().select(
        "player",
        "game_id",
        "game_number",
        "recent_avg_points",
        F.try_divide("made", "attempted").alias("recent_three_accuracy"),
        "points_to_date",
        F.coalesce(points > F.col("old_high"), points.isNotNull()).alias("new_high"),
    )


def scoring_streaks(
    boxscore: DataFrame, games: DataFrame, min_points: int = 20, min_games: int = 3
) -> DataFrame:
    """Find all streaks of at least `min_games` consecutive games with `min_points` or more."""
    meets_threshold = F.coalesce(F.col("PTS") >= min_points, F.lit(False))
    stat_lines = get_dated_lines(boxscore, games).select(
        "player", "game_id", "game_date", "PTS"
    )
    # Excluding the current row groups each below-threshold game with the streak it ends. A streak without one is ongoing.
    prior_streak_breaks = running_sum(
        (~meets_threshold).cast("int"), include_current=False
    )
    game_date = F.col("game_date")
    streaks = _scan_player_games(
        stat_lines, {"lapses_before": prior_streak_breaks}
    ).aggregate(
        ["player", F.zeroifnull("lapses_before").alias("run")],
        F.min_by("game_id", F.struct(game_date, "game_id")).alias("first_game_id"),
        F.min(game_date).alias("start_date"),
        F.max(F.when(meets_threshold, game_date)).alias("end_date"),
        F.count_if(meets_threshold).alias("games"),
        F.sum(F.when(meets_threshold, F.col("PTS"))).alias("points"),
        F.bool_and(meets_threshold).alias("ongoing"),
    )
    return streaks.rows().where(F.col("games") >= min_games).drop("run")


def find_team_stints(boxscore: DataFrame, games: DataFrame) -> DataFrame:
    """Group each player's consecutive games for the same team into stints, numbered from 1."""
    team = F.col("team")
    stat_lines = (
        get_dated_lines(boxscore, games)
        .where(team.isNotNull())
        .select("player", "game_id", "game_date", "team", "PTS")
    )
    team_changed = ~team.eqNullSafe(F.col("last_team"))
    stints = _scan_player_games(
        stat_lines,
        {"last_team": previous_non_null(team)},
        {"stint": running_count(team_changed)},
    ).aggregate(
        ["player", "stint", "team"],
        F.max(F.when(team_changed, F.col("last_team"))).alias("previous_team"),
        F.min("game_date").alias("start_date"),
        F.max("game_date").alias("end_date"),
        F.count("*").alias("games"),
        F.avg("PTS").alias("avg_points"),
    )
    return stints.rows()

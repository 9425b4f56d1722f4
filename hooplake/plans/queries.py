"""Queries that compute the data model and dashboard metrics directly from lake tables."""

from pyspark.sql import DataFrame, SparkSession

from hooplake.plans import boxscore, boxstats, metrics, players, plays
from hooplake.sources.lake import read_table, read_tables


def clean_boxscore(spark: SparkSession, lake: str) -> DataFrame:
    """Return typed box score lines for players who played."""
    return boxscore.clean_boxscore(read_table(spark, lake, "boxscore"))


def current_lines(spark: SparkSession, lake: str) -> DataFrame:
    """Return one line per player and game, with corrections applied and withdrawn lines removed."""
    return boxscore.current_lines(read_table(spark, lake, "boxscore"))


def clean_players(spark: SparkSession, lake: str) -> DataFrame:
    """Return typed player records, deduplicated by name."""
    return players.clean_players(read_table(spark, lake, "player_info"))


def player_careers(spark: SparkSession, lake: str) -> DataFrame:
    """Return one row per player name, with career duration and age at career start and end."""
    return players.player_careers(read_table(spark, lake, "player_info"))


def player_boxstats(spark: SparkSession, lake: str) -> DataFrame:
    """Build the 17-column analysis table without materializing it."""
    return boxstats.player_boxstats(
        *read_tables(spark, lake, "boxscore", "player_info")
    )


def play_events(spark: SparkSession, lake: str) -> DataFrame:
    """Parse the play log into typed events."""
    return plays.play_events(read_table(spark, lake, "play_data"))


def _read_shooting_lines(spark: SparkSession, lake: str) -> DataFrame:
    return boxscore.clean_boxscore(
        read_table(spark, lake, "boxscore"), counts=("FG3", "FG3A", "PTS")
    )


def avg_points_per_game(spark: SparkSession, lake: str) -> DataFrame:
    """Compute each player's average points per game."""
    return metrics.avg_points_per_game(_read_shooting_lines(spark, lake))


def three_point_accuracy(spark: SparkSession, lake: str) -> DataFrame:
    """Compute each player's ratio of three-pointers made to attempted."""
    return metrics.three_point_accuracy(_read_shooting_lines(spark, lake))


def _read_careers_with_games(spark: SparkSession, lake: str) -> DataFrame:
    return boxstats.careers_with_games(
        *read_tables(spark, lake, "boxscore", "player_info")
    )


def career_duration_distribution(spark: SparkSession, lake: str) -> DataFrame:
    """Count players by career duration."""
    return metrics.career_duration_distribution(_read_careers_with_games(spark, lake))


def age_breakdown(spark: SparkSession, lake: str) -> DataFrame:
    """Count players by five-year age band at career start and end."""
    return metrics.age_breakdown(_read_careers_with_games(spark, lake))


def team_season_shooting_cube(spark: SparkSession, lake: str) -> DataFrame:
    """Aggregate scoring and shooting metrics over every grouping set of team, season and game type."""
    return metrics.shooting_cube(
        clean_boxscore(spark, lake), read_table(spark, lake, "games")
    )

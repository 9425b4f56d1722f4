"""Queries that compute ratings, forecasts and other model outputs from a data lake."""

from pyspark.sql import DataFrame, SparkSession

from hooplake.models import (
    anomalies,
    game_forecasts,
    season_forecasts,
    skill,
    styles,
    win_probability,
)
from hooplake.sources.lake import read_table, read_tables


def similar_players(spark: SparkSession, lake: str) -> DataFrame:
    """Find the five most similar players to each player, based on per-minute stats."""
    return styles.find_similar_players(read_table(spark, lake, "boxscore"))


def player_style_clusters(spark: SparkSession, lake: str) -> DataFrame:
    """Cluster players into five playing styles."""
    return styles.cluster_player_styles(read_table(spark, lake, "boxscore"))


def three_point_skill_estimate(spark: SparkSession, lake: str) -> DataFrame:
    """Estimate each player's true three-point accuracy, using shrinkage to correct for small samples."""
    return skill.estimate_three_point_skill(read_table(spark, lake, "boxscore"))


def points_forecast(spark: SparkSession, lake: str) -> DataFrame:
    """Predict each player's points in every game of the latest season."""
    return game_forecasts.points_forecast(
        *read_tables(spark, lake, "boxscore", "games")
    )


def home_win_forecast(spark: SparkSession, lake: str) -> DataFrame:
    """Predict the home win probability for every game of the latest season."""
    return game_forecasts.home_win_forecast(
        *read_tables(spark, lake, "boxscore", "games")
    )


def in_game_win_probability(spark: SparkSession, lake: str) -> DataFrame:
    """Predict the home win probability after every play of the latest season."""
    return win_probability.predict_win_probability(
        *read_tables(spark, lake, "play_data", "games")
    )


def career_end_risk(spark: SparkSession, lake: str) -> DataFrame:
    """Predict each qualifying player's probability of not playing in the following season."""
    return season_forecasts.career_end_risk(
        *read_tables(spark, lake, "boxscore", "games", "player_info")
    )


def salary_estimate(spark: SparkSession, lake: str) -> DataFrame:
    """Return each player's actual salary and an estimate based on age and previous-season stats."""
    return season_forecasts.salary_estimate(
        *read_tables(spark, lake, "boxscore", "games", "player_info", "salaries")
    )


def stat_line_anomalies(spark: SparkSession, lake: str) -> DataFrame:
    """Detect stat lines that pass validation but are extreme outliers for the player."""
    return anomalies.detect_stat_line_anomalies(
        *read_tables(spark, lake, "boxscore", "games")
    )

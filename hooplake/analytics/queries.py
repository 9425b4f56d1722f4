"""Data lake queries for player, team, play and teammate network reports."""

from pyspark.sql import DataFrame, SparkSession

from hooplake.analytics import (
    approximate,
    careers,
    game_logs,
    lineups,
    network,
    seasons,
    shooting,
    teams,
)
from hooplake.jobs.queries import player_boxstats_load
from hooplake.scratch import create_scratch_folder
from hooplake.sources.lake import read_table, read_tables


def player_game_log(spark: SparkSession, lake: str) -> DataFrame:
    """Return each player's current stat lines with date, season, opponent and game number."""
    return game_logs.build_game_log(*read_tables(spark, lake, "boxscore", "games"))


def player_rolling_form(spark: SparkSession, lake: str) -> DataFrame:
    """Compute each player's ten-game rolling scoring average and three-point accuracy, plus cumulative points."""
    return game_logs.compute_rolling_form(
        *read_tables(spark, lake, "boxscore", "games")
    )


def scoring_streaks(spark: SparkSession, lake: str) -> DataFrame:
    """Find all streaks of three or more consecutive games with at least 20 points."""
    return game_logs.scoring_streaks(*read_tables(spark, lake, "boxscore", "games"))


def player_team_stints(spark: SparkSession, lake: str) -> DataFrame:
    """Derive each player's team stints from the games they played."""
    return game_logs.find_team_stints(*read_tables(spark, lake, "boxscore", "games"))


def player_season_lines(spark: SparkSession, lake: str) -> DataFrame:
    """Compute games, minutes, scoring, shooting and age per player and season."""
    return seasons.compute_season_totals_with_age(
        *read_tables(spark, lake, "boxscore", "games", "player_info")
    )


def season_scoring_ranks(spark: SparkSession, lake: str) -> DataFrame:
    """Rank each season's qualified players by points per game."""
    return seasons.compute_scoring_ranks(*read_tables(spark, lake, "boxscore", "games"))


def player_availability(spark: SparkSession, lake: str) -> DataFrame:
    """Count games played and games missed by reason, per player and season."""
    return seasons.compute_availability(*read_tables(spark, lake, "boxscore", "games"))


def scoring_age_curve(spark: SparkSession, lake: str) -> DataFrame:
    """Compare the same players' scoring averages at consecutive ages."""
    return seasons.compute_scoring_age_curve(
        *read_tables(spark, lake, "boxscore", "games", "player_info")
    )


def salary_per_point(spark: SparkSession, lake: str) -> DataFrame:
    """Compute salary per point scored for each player and season."""
    return seasons.compute_salary_per_point(
        *read_tables(spark, lake, "boxscore", "games", "salaries")
    )


def career_survival(spark: SparkSession, lake: str) -> DataFrame:
    """Estimate career survival curves by starting age, treating active players as right-censored."""
    return careers.estimate_career_survival(read_table(spark, lake, "player_info"))


def team_top_performances(spark: SparkSession, lake: str) -> DataFrame:
    """Return each team's ten highest-scoring stat lines from the stored analysis table."""
    return teams.get_top_performances(player_boxstats_load(spark, lake))


def team_standings(spark: SparkSession, lake: str) -> DataFrame:
    """Compute the standings for each regular season."""
    return teams.compute_standings(read_table(spark, lake, "games"))


def coach_records(spark: SparkSession, lake: str) -> DataFrame:
    """Compute each head coach's win-loss record."""
    return teams.coach_records(*read_tables(spark, lake, "coaches", "games"))


def shot_accuracy_by_distance(spark: SparkSession, lake: str) -> DataFrame:
    """Compare each player's accuracy by shot distance with the overall accuracy at that distance."""
    return shooting.compute_accuracy_by_distance(read_table(spark, lake, "play_data"))


def clutch_scoring(spark: SparkSession, lake: str) -> DataFrame:
    """Compute each player's scoring in the last five minutes of close games."""
    return shooting.compute_clutch_scoring(read_table(spark, lake, "play_data"))


def lineup_plus_minus(spark: SparkSession, lake: str) -> DataFrame:
    """Compute points for and against each five-player lineup."""
    return lineups.compute_lineup_plus_minus(read_table(spark, lake, "play_data"))


def teammate_pairs(spark: SparkSession, lake: str) -> DataFrame:
    """Count shared games for every pair of teammates."""
    return network.teammate_pairs(read_table(spark, lake, "boxscore"))


def teammate_separation(spark: SparkSession, lake: str) -> DataFrame:
    """Compute each player's degrees of separation from the all-time top scorer in the teammate network."""
    return network.compute_teammate_separation(read_table(spark, lake, "boxscore"))


def teammate_centrality(spark: SparkSession, lake: str) -> DataFrame:
    """Compute each player's PageRank centrality in the teammate network."""
    return network.compute_teammate_centrality(read_table(spark, lake, "boxscore"))


def approx_distinct_players(spark: SparkSession, lake: str) -> DataFrame:
    """Estimate distinct players for every grouping of team and season from stored sketches."""
    sketches_path = f"{create_scratch_folder(spark)}/player_sketches"
    approximate.write_player_sketches(
        *read_tables(spark, lake, "boxscore", "games"), sketches_path
    )
    return approximate.estimate_distinct_players(spark, sketches_path)


def approx_stat_quantiles(spark: SparkSession, lake: str) -> DataFrame:
    """Estimate each team's quantiles of points, minutes and three-point attempts per stat line."""
    return approximate.estimate_stat_quantiles(read_table(spark, lake, "boxscore"))

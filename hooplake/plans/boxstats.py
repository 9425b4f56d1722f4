"""The analysis table: box score lines of players who played, enriched with career data."""

from pyspark.sql import DataFrame

from hooplake.operators.joins import lookup_join
from hooplake.plans.boxscore import clean_boxscore
from hooplake.plans.players import player_careers

BOXSTATS_SCHEMA = """
    player STRING, game_id BIGINT, team STRING, minutes_played DOUBLE,
    FG INT, FGA INT, FG3 INT, FG3A INT, FT INT, FTA INT, PTS INT,
    career_start INT, career_end INT, birth_date DATE, career_duration INT, career_start_age INT, career_end_age INT"""


def with_careers(lines: DataFrame, careers: DataFrame) -> DataFrame:
    """Left join lines to careers on the exact player name. Unmatched lines get null career columns."""
    joined = lookup_join(lines, careers, "player")
    return joined.select(
        "player", *(name for name in joined.columns if name != "player")
    )


def player_boxstats(boxscore: DataFrame, player_info: DataFrame) -> DataFrame:
    """Build the 17-column analysis table from the two raw tables."""
    return with_careers(clean_boxscore(boxscore), player_careers(player_info))


def careers_with_games(boxscore: DataFrame, player_info: DataFrame) -> DataFrame:
    """Return the distinct careers that appear in the analysis table, without building that table."""
    player_names = clean_boxscore(boxscore, counts=()).select("player").distinct()
    return player_careers(player_info).join(player_names, "player", "semi")

"""Typed player records and careers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.functions.numbers import parse_count
from hooplake.functions.text import blank_to_null, strip_marker
from hooplake.functions.times import age_in, parse_long_date, years_between
from hooplake.operators.dedupe import dedupe_by_max

# Maps the raw player columns that the model reads to their cleaned names.
COLUMN_RENAMES = {
    "playerName": "player",
    "From": "career_start",
    "To": "career_end",
    "birthDate": "birth_date",
}

RECORD_COLUMNS = ("career_start", "career_end", "birth_date")
CAREER_COLUMNS = (
    *RECORD_COLUMNS,
    "career_duration",
    "career_start_age",
    "career_end_age",
)


def filter_has_birth_date(player_info: DataFrame) -> DataFrame:
    """Return the raw records with a non-empty birth date, whether or not it can be parsed."""
    return player_info.where(F.col("birthDate") != "")


def parse_player_records(player_info: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse every record that has a birth date, passing `extra_columns` through unchanged."""
    return filter_has_birth_date(player_info).select(
        strip_marker(blank_to_null("playerName")).alias("player"),
        parse_count(F.col("From")).alias("career_start"),
        parse_count(F.col("To")).alias("career_end"),
        parse_long_date(F.col("birthDate")).alias("birth_date"),
        *extra_columns,
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Deduplicate to the latest career per player name. Name is the only key, so players who share one are merged."""
    return dedupe_by_max(records, ["player"], RECORD_COLUMNS)


def clean_players(player_info: DataFrame) -> DataFrame:
    """Parse the player table and deduplicate it by name."""
    return get_latest_records(parse_player_records(player_info))


def with_career_spans(players: DataFrame) -> DataFrame:
    """Add the career duration and the player's age at career start and end."""
    start_year, end_year, birth_date = (F.col(name) for name in RECORD_COLUMNS)
    return players.withColumns(
        {
            "career_duration": years_between(start_year, end_year),
            "career_start_age": age_in(start_year, birth_date),
            "career_end_age": age_in(end_year, birth_date),
        }
    )


def player_careers(player_info: DataFrame) -> DataFrame:
    """Return one row per player name with all six career columns."""
    return with_career_spans(clean_players(player_info))

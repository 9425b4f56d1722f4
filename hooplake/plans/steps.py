"""Individual cleaning steps, each applied in isolation to a full lake table.

Use these to debug a suspect value in the analysis table by inspecting how one step transforms the raw data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions import text, times
from hooplake.functions.numbers import parse_count
from hooplake.operators.dedupe import dedupe_by_max
from hooplake.operators.joins import lookup_join
from hooplake.plans import boxscore, players
from hooplake.sources.lake import read_table


def project_columns(spark: SparkSession, lake: str) -> DataFrame:
    """Select the eleven raw box score columns used for cleaning."""
    return read_table(spark, lake, "boxscore").select(*boxscore.RAW_COLUMNS)


def rename_columns(spark: SparkSession, lake: str) -> DataFrame:
    """Rename the raw player columns to match the analysis table."""
    return (
        read_table(spark, lake, "player_info")
        .select(*players.COLUMN_RENAMES)
        .withColumnsRenamed(players.COLUMN_RENAMES)
    )


def cast_columns(spark: SparkSession, lake: str) -> DataFrame:
    """Cast the count columns of every raw line to integers. Unparseable values become null."""
    return project_columns(spark, lake).withColumns(
        {name: parse_count(F.col(name)) for name in boxscore.COUNT_COLUMNS}
    )


def filter_not_null(spark: SparkSession, lake: str) -> DataFrame:
    """Return the raw player records with a non-empty birth date."""
    return players.filter_has_birth_date(read_table(spark, lake, "player_info"))


def filter_not_in(spark: SparkSession, lake: str) -> DataFrame:
    """Return the raw lines whose time played is neither missing nor an absence reason."""
    return project_columns(spark, lake).where(boxscore.has_played())


def strip_marker(spark: SparkSession, lake: str) -> DataFrame:
    """Return each player name before and after stripping honorary markers."""
    return read_table(spark, lake, "player_info").select(
        "playerName", text.strip_marker("playerName").alias("player")
    )


def regex_extract(spark: SparkSession, lake: str) -> DataFrame:
    """Extract the minute and second digits from each line's time played. Non-matches yield an empty string."""
    return read_table(spark, lake, "boxscore").select(
        "game_id",
        "playerName",
        "MP",
        F.regexp_extract("MP", r"\A([0-9]+):", 1).alias("minute_digits"),
        F.regexp_extract("MP", r":([0-9]+)\z", 1).alias("second_digits"),
    )


def clock_to_minutes(spark: SparkSession, lake: str) -> DataFrame:
    """Return each line's raw time played and its value in minutes."""
    minutes = times.clock_to_minutes(F.col("MP")).alias("minutes_played")
    return read_table(spark, lake, "boxscore").select(
        "game_id", "playerName", "MP", minutes
    )


def parse_long_date(spark: SparkSession, lake: str) -> DataFrame:
    """Return each record's raw and parsed birth date."""
    birth_date = times.parse_long_date(F.col("birthDate")).alias("birth_date")
    return read_table(spark, lake, "player_info").select(
        "playerName", "birthDate", birth_date
    )


def year_of(spark: SparkSession, lake: str) -> DataFrame:
    """Extract each record's birth year, which is used to compute ages."""
    return parse_long_date(spark, lake).select(
        "playerName", "birthDate", F.year("birth_date").alias("birth_year")
    )


def _read_career_spans(spark: SparkSession, lake: str) -> DataFrame:
    return players.with_career_spans(
        players.parse_player_records(read_table(spark, lake, "player_info"))
    )


def career_duration(spark: SparkSession, lake: str) -> DataFrame:
    """Compute the career duration for every version of each player record."""
    return _read_career_spans(spark, lake).select(
        "player", "career_start", "career_end", "career_duration"
    )


def career_start_age(spark: SparkSession, lake: str) -> DataFrame:
    """Compute the age at career start for every version of each player record."""
    return _read_career_spans(spark, lake).select(
        "player", "career_start", "birth_date", "career_start_age"
    )


def career_end_age(spark: SparkSession, lake: str) -> DataFrame:
    """Compute the age at career end for every version of each player record."""
    return _read_career_spans(spark, lake).select(
        "player", "career_end", "birth_date", "career_end_age"
    )


def dedupe_by_key(spark: SparkSession, lake: str) -> DataFrame:
    """Deduplicate player records by name, including the retained record's latest scrape time."""
    records = players.parse_player_records(
        read_table(spark, lake, "player_info"), "scrapedAt"
    )
    return dedupe_by_max(records, ["player"], [*players.RECORD_COLUMNS, "scrapedAt"])


def left_join(spark: SparkSession, lake: str) -> DataFrame:
    """Left join the lines of players who played to player records on the exact name, adding a `matched` flag."""
    lines = boxscore.clean_boxscore(
        read_table(spark, lake, "boxscore"), counts=()
    ).select("player", "game_id", "team")
    records = players.clean_players(read_table(spark, lake, "player_info")).withColumn(
        "matched", F.lit(True)
    )
    return lookup_join(lines, records, "player").fillna({"matched": False})

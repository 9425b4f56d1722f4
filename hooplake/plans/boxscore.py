"""Parsing, cleaning and deduplication of box score lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.functions.numbers import parse_count
from hooplake.functions.text import blank_to_null
from hooplake.functions.times import clock_to_minutes
from hooplake.operators.dedupe import dedupe_by_max

# Placeholder values in the minutes played column (`MP`) when a player did not play.
DID_NOT_DRESS = "Did Not Dress"
DID_NOT_PLAY = "Did Not Play"
NOT_WITH_TEAM = "Not With Team"
SUSPENDED = "Player Suspended"
ABSENCE_REASONS = (DID_NOT_DRESS, DID_NOT_PLAY, NOT_WITH_TEAM, SUSPENDED)

# Field goals, three-pointers and free throws (made and attempted), plus points.
COUNT_COLUMNS = ("FG", "FGA", "FG3", "FG3A", "FT", "FTA", "PTS")

RAW_COLUMNS = ("game_id", "teamName", "playerName", "MP", *COUNT_COLUMNS)
LINE_COLUMNS = ("game_id", "team", "player", "minutes_played", *COUNT_COLUMNS)
LINE_SCHEMA = """
    game_id BIGINT, team STRING, player STRING, minutes_played DOUBLE,
    FG INT, FGA INT, FG3 INT, FG3A INT, FT INT, FTA INT, PTS INT"""
LINE_KEY = ("game_id", "player")

# A version is one scrape of a line. The latest is kept; the other columns break ties deterministically.
VERSION_SCHEMA = f"{LINE_SCHEMA}, scrapedAt TIMESTAMP_NTZ, took_part BOOLEAN"
VERSION_ORDER_COLUMNS = (
    "scrapedAt",
    "took_part",
    "PTS",
    "minutes_played",
    "FG",
    "FGA",
    "FG3",
    "FG3A",
    "FT",
    "FTA",
    "team",
)


def has_played() -> Column:
    """Return whether the player on a raw line played. Never null, and simple enough for Parquet predicate pushdown."""
    time_played = F.col("MP")
    return time_played.isNotNull() & ~time_played.isin("", *ABSENCE_REASONS)


def parse_line_columns(counts: Sequence[str] = COUNT_COLUMNS) -> list[Column]:
    """Return expressions that parse a raw line into typed columns. Unparseable values become null."""
    return [
        F.col("game_id").try_cast("bigint").alias("game_id"),
        blank_to_null("teamName").alias("team"),
        blank_to_null("playerName").alias("player"),
        clock_to_minutes(F.col("MP")).alias("minutes_played"),
        *(parse_count(F.col(name)).alias(name) for name in counts),
    ]


def clean_boxscore(
    boxscore: DataFrame, counts: Sequence[str] = COUNT_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the raw lines of players who played, without deduplicating. Supports streaming DataFrames.

    `counts` selects the statistics to parse, and `keep` lists raw columns to pass through.
    """
    return boxscore.where(has_played()).select(*parse_line_columns(counts), *keep)


def parse_line_versions(boxscore: DataFrame) -> DataFrame:
    """Parse every scraped line that has a player name, including those where the player did not play."""
    named_lines = boxscore.where(F.col("playerName") != "")
    return named_lines.select(
        *parse_line_columns(), "scrapedAt", has_played().alias("took_part")
    )


def drop_withdrawn_lines(latest_versions: DataFrame) -> DataFrame:
    """Remove lines whose latest version says the player did not play, then drop the version columns."""
    return latest_versions.where("took_part").drop("scrapedAt", "took_part")


def current_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate to the latest version per player and game, excluding withdrawn lines."""
    return drop_withdrawn_lines(
        dedupe_by_max(versions, LINE_KEY, VERSION_ORDER_COLUMNS)
    )


def current_lines(boxscore: DataFrame) -> DataFrame:
    """Return one line per player and game, with corrections applied and withdrawn lines removed."""
    return current_versions(parse_line_versions(boxscore))

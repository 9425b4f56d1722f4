"""Game schedule transformations and joins from box score lines to the schedule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.operators.groups import Groups
from hooplake.operators.joins import lookup_join
from hooplake.plans.boxscore import COUNT_COLUMNS, current_versions, parse_line_versions


def is_decided() -> Column:
    """Return whether a game has two non-null, unequal scores. Cancelled games do not."""
    return F.col("pointsHome") != F.col("pointsAway")


def has_two_teams() -> Column:
    """Return whether a game has two distinct, non-empty team names."""
    home, away = F.col("homeTeam"), F.col("awayTeam")
    return (home != "") & (away != "") & (home != away)


def home_margin() -> Column:
    """Return the home team's listed score minus the away team's."""
    return F.col("pointsHome").cast("bigint") - F.col("pointsAway")


def select_by_side(
    home_value: Column | int | bool, away_value: Column | int | bool
) -> Column:
    """Return `home_value` if `team` is the home team, `away_value` if it is the away team, and null otherwise."""
    team = F.col("team")
    return F.when(team == F.col("homeTeam"), home_value).when(
        team == F.col("awayTeam"), away_value
    )


def game_seasons(games: DataFrame) -> DataFrame:
    """Return each game's `season`, identified by its start year."""
    return games.select("game_id", F.col("seasonStartYear").alias("season"))


def game_sides(games: DataFrame) -> DataFrame:
    """Unpivot each game into two rows, one from each team's perspective."""

    def build_side_struct(side: str, *columns: str) -> Column:
        fields = zip(
            columns, ("team", "opponent", "points_for", "points_against"), strict=True
        )
        return F.struct(
            F.lit(side).alias("side"),
            *(F.col(column).alias(field) for column, field in fields),
        )

    home = build_side_struct("home", "homeTeam", "awayTeam", "pointsHome", "pointsAway")
    away = build_side_struct("away", "awayTeam", "homeTeam", "pointsAway", "pointsHome")
    return games.select(
        "game_id",
        F.col("seasonStartYear").alias("season"),
        F.col("gameDate").alias("game_date"),
        F.inline(F.array(home, away)),
    )


def get_dated_lines(boxscore: DataFrame, games: DataFrame) -> Groups:
    """Return the current lines of games with a known date and season, adding `is_home` and `opponent`.

    The result is partitioned by player, so version deduplication and downstream per-player computations
    share one shuffle.
    """
    schedule = games.select(
        "game_id", "gameDate", "seasonStartYear", "homeTeam", "awayTeam"
    )
    versions = parse_line_versions(boxscore)
    dated_versions = lookup_join(
        versions,
        schedule.dropna(subset=["gameDate", "seasonStartYear"]),
        "game_id",
        "inner",
    ).select(
        "player",
        "game_id",
        "team",
        "minutes_played",
        *COUNT_COLUMNS,
        F.col("gameDate").alias("game_date"),
        F.col("seasonStartYear").alias("season"),
        select_by_side(True, False).alias("is_home"),
        select_by_side(F.col("awayTeam"), F.col("homeTeam")).alias("opponent"),
        "scrapedAt",
        "took_part",
    )
    return Groups.of(dated_versions, ["player"], counted_in=versions).transform(
        current_versions
    )

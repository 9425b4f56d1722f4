"""Season-level player reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hooplake.functions.numbers import parse_dollars, ratio_of_sums
from hooplake.functions.times import age_in, season_end_year
from hooplake.operators.groups import Groups
from hooplake.operators.joins import lookup_join
from hooplake.operators.sequences import running_sum, with_running_aggregates
from hooplake.plans.boxscore import (
    DID_NOT_DRESS,
    DID_NOT_PLAY,
    NOT_WITH_TEAM,
    SUSPENDED,
    has_played,
)
from hooplake.plans.games import get_dated_lines, game_seasons
from hooplake.plans.players import clean_players
from hooplake.scratch import materialize

# Minimum games in a season for a player to qualify. Averages over fewer games are not meaningful.
MIN_QUALIFYING_GAMES = 5

# Reasons for missing a game, in order of precedence. If scraped records conflict, the first one listed is used.
ABSENCE_REASONS = {
    "suspended": SUSPENDED,
    "not_with_team": NOT_WITH_TEAM,
    "did_not_dress": DID_NOT_DRESS,
    "did_not_play": DID_NOT_PLAY,
}


def compute_season_totals(boxscore: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate games, minutes, scoring and shooting per player and season, including playoffs."""
    totals = get_dated_lines(boxscore, games).aggregate(
        ["player", "season"],
        F.count("PTS").alias("games"),
        F.count_distinct("team").alias("teams"),
        F.sum("minutes_played").alias("minutes"),
        F.sum("PTS").alias("points"),
        F.avg("PTS").alias("avg_points"),
        ratio_of_sums("FG", "FGA").alias("fg_accuracy"),
        ratio_of_sums("FG3", "FG3A").alias("three_accuracy"),
        ratio_of_sums("FT", "FTA").alias("ft_accuracy"),
    )
    return totals.rows()


def compute_season_totals_with_age(
    boxscore: DataFrame, games: DataFrame, player_info: DataFrame
) -> DataFrame:
    """Extend `compute_season_totals` with the age the player reached in the year the season ended."""
    totals = compute_season_totals(boxscore, games)
    age = age_in(season_end_year(F.col("season")), F.col("birth_date"))
    with_birth_dates = totals.join(clean_players(player_info), "player", "left")
    return with_birth_dates.select(
        "player", "season", age.alias("age"), *totals.columns[2:]
    )


def compute_scoring_ranks(boxscore: DataFrame, games: DataFrame) -> DataFrame:
    """Compute each qualified player's rank and percentile by points per game within the season.

    A rank window would sort all of a season's players in one task. Instead, count players per distinct
    average, take the cumulative sum of those counts, and join the result back.
    """
    totals = compute_season_totals(boxscore, games).where(
        F.col("games") >= MIN_QUALIFYING_GAMES
    )
    qualified_players = materialize(
        totals.select("season", "player", "games", "avg_points")
    )
    counts_by_average = qualified_players.groupBy("season", "avg_points").agg(
        F.count("*").alias("tied")
    )
    cumulative_counts = with_running_aggregates(
        Groups.of(counts_by_average, ["season"]),
        ["season"],
        ["avg_points"],
        {"at_most": running_sum(F.col("tied"))},
    )
    season_counts = qualified_players.groupBy("season").agg(
        F.count("*").alias("ranked")
    )
    ranks = lookup_join(cumulative_counts.rows(), season_counts, "season").select(
        "season",
        "avg_points",
        (F.col("ranked") - F.col("at_most") + 1).alias("place"),
        (F.col("at_most") / F.col("ranked")).alias("percentile"),
    )
    return lookup_join(qualified_players, ranks, ["season", "avg_points"])


def compute_availability(boxscore: DataFrame, games: DataFrame) -> DataFrame:
    """Count games played and games missed by reason, per player and season."""
    status_conditions = {
        "played": has_played(),
        **{reason: F.col("MP") == text for reason, text in ABSENCE_REASONS.items()},
        "unrecorded": F.lit(True),
    }
    status = F.coalesce(
        *(
            F.when(condition, status_code)
            for status_code, condition in enumerate(status_conditions.values())
        )
    )
    game_statuses = (
        boxscore.where(F.col("playerName") != "")
        .groupBy(F.col("playerName").alias("player"), "game_id")
        .agg(F.min(status).alias("status"))
    )
    counts = {
        name: F.count_if(F.col("status") == status_code)
        for status_code, name in enumerate(status_conditions)
    }
    return (
        lookup_join(game_statuses, game_seasons(games), "game_id")
        .groupBy("player", "season")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            (counts["played"] / F.count("*")).alias("played_share"),
        )
    )


def compute_scoring_age_curve(
    boxscore: DataFrame, games: DataFrame, player_info: DataFrame
) -> DataFrame:
    """Compare scoring averages at consecutive ages for players who qualified in both seasons."""
    qualified_players = (
        compute_season_totals_with_age(boxscore, games, player_info)
        .where(F.col("games") >= MIN_QUALIFYING_GAMES)
        .dropna(subset="age")
    )
    player_window = Window.partitionBy("player").orderBy("season")
    is_consecutive_season = F.lead("season").over(player_window) - 1 == F.col("season")
    return (
        qualified_players.withColumn(
            "next_avg_points",
            F.when(is_consecutive_season, F.lead("avg_points").over(player_window)),
        )
        .dropna(subset="next_avg_points")
        .groupBy("age")
        .agg(
            F.count("*").alias("players"),
            F.avg("avg_points").alias("avg_before"),
            F.avg("next_avg_points").alias("avg_after"),
            F.count_if(F.col("next_avg_points") > F.col("avg_points")).alias(
                "improved"
            ),
        )
    )


def compute_season_salaries(salaries: DataFrame) -> DataFrame:
    """Sum each player's salary per season across teams, ignoring duplicate rows and unparseable amounts."""
    return (
        salaries.select("playerName", "seasonStartYear", "teamName", "salary")
        .distinct()
        .select(
            F.col("playerName").alias("player"),
            F.col("seasonStartYear").alias("season"),
            parse_dollars(F.col("salary")).alias("dollars"),
        )
        .where("player != '' AND season IS NOT NULL AND dollars IS NOT NULL")
        .groupBy("player", "season")
        .agg(F.sum("dollars").alias("dollars"))
    )


def compute_salary_per_point(
    boxscore: DataFrame, games: DataFrame, salaries: DataFrame
) -> DataFrame:
    """Compute salary per point scored for each player and season."""
    scoring = compute_season_totals(boxscore, games).select(
        "player", "season", "games", "points"
    )
    salaries_with_points = (
        compute_season_salaries(salaries)
        .join(scoring, ["player", "season"], "left")
        .fillna(0, ["games", "points"])
    )
    return salaries_with_points.withColumn(
        "dollars_per_point",
        F.when(F.col("points") > 0, F.col("dollars") / F.col("points")),
    )

"""In-game home win probability model, trained on play-by-play data from earlier seasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.models.linear import fit_logistic
from hooplake.operators.groups import Groups
from hooplake.operators.joins import lookup_join
from hooplake.operators.sequences import (
    previous_non_null,
    running_sum,
    with_running_aggregates,
)
from hooplake.plans.games import select_by_side, home_margin, is_decided
from hooplake.plans.plays import parse_plays
from hooplake.scratch import materialize_with_metrics

REGULAR_PERIODS = 4
PERIOD_SECONDS = 720
_GAME_SECONDS = REGULAR_PERIODS * PERIOD_SECONDS

# Missing plays make the logged margin uncertain even at the buzzer, which is modeled as extra seconds remaining.
# Each offset produces one feature, and the regression learns how to weight them.
_SMOOTHING_SECONDS = (10, 120, 1200)


def _seconds_remaining() -> Column:
    """Return the seconds left in regulation or the current overtime, or null if the period or clock is unknown."""
    periods_remaining = F.greatest(
        REGULAR_PERIODS - F.col("period").cast("bigint"), F.lit(0)
    )
    return F.when(
        F.col("period") >= 1, periods_remaining * PERIOD_SECONDS + F.col("seconds_left")
    )


def _build_game_states(play_data: DataFrame, games: DataFrame) -> DataFrame:
    """Compute the home team's `margin` and the forward-filled `time_left` after each play of a decided game."""
    decided_games = (
        games.withColumnRenamed("seasonStartYear", "season")
        .where(is_decided())
        .dropna(subset="season")
    )
    results = decided_games.select(
        "game_id",
        "homeTeam",
        "awayTeam",
        "season",
        (home_margin() > 0).alias("home_won"),
    )
    margin_delta = F.coalesce(select_by_side(1, -1), F.lit(0)) * F.col("points")
    plays = lookup_join(parse_plays(play_data), results, "game_id", "inner").select(
        "game_id",
        "play_no",
        "season",
        "home_won",
        margin_delta.alias("swing"),
        _seconds_remaining().alias("stated"),
    )
    by_game = Groups.of(plays, ["game_id"], counted_in=play_data).transform(
        DataFrame.distinct
    )
    aggregates = {
        "margin": running_sum(F.col("swing")),
        "stated_before": previous_non_null(F.col("stated")),
    }
    states = with_running_aggregates(
        by_game, ["game_id"], ["play_no"], aggregates
    ).rows()
    time_left = F.coalesce("stated", "stated_before", F.lit(_GAME_SECONDS))
    return states.select(
        "game_id",
        "play_no",
        "margin",
        "home_won",
        "season",
        time_left.alias("time_left"),
    )


def predict_win_probability(play_data: DataFrame, games: DataFrame) -> DataFrame:
    """Predict the home win `probability` after each play of the latest season.

    The margin is modeled as a random walk, so it is divided by the square root of the time left (Stern, 1994).
    Home advantage decays as time runs out. Plays are deduplicated, and `baseline` is the home win rate in
    earlier seasons.
    """
    season = F.col("season")
    margin = F.col("margin")
    time_left = F.col("time_left")
    states, latest = materialize_with_metrics(
        _build_game_states(play_data, games), season=F.max(season)
    )
    training = states.where(season < latest["season"])
    (home_win_rate,) = (
        training.select("game_id", "home_won")
        .distinct()
        .agg(F.avg(F.col("home_won").cast("int")))
        .first()
    )
    baseline = F.lit(0.5 if home_win_rate is None else home_win_rate)

    features = [
        *(margin / F.sqrt(time_left + offset) for offset in _SMOOTHING_SECONDS),
        F.sqrt(time_left / _GAME_SECONDS),
    ]
    probability = fit_logistic(training, features, F.col("home_won"), baseline)
    return states.where(season == latest["season"]).select(
        "game_id",
        "play_no",
        margin,
        "home_won",
        baseline.alias("baseline"),
        probability.alias("probability"),
    )

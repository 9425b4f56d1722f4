"""Forecast games in the latest season using models trained on earlier seasons.

Features are point-in-time correct: they use only data from before the game date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.models.linear import fit_linear, fit_logistic
from hooplake.operators.groups import Groups
from hooplake.operators.joins import lookup_join
from hooplake.operators.sequences import PrecedingTotal, with_preceding_totals
from hooplake.plans.boxscore import parse_line_versions
from hooplake.plans.games import (
    select_by_side,
    get_dated_lines,
    home_margin,
    is_decided,
)
from hooplake.scratch import materialize_with_metrics

# Lookback windows for player history, in days. None means unbounded.
HORIZONS = {"career": None, "year": 365, "month": 30}


def _with_player_history(lines: Groups, *columns: str) -> DataFrame:
    """Add the player's preceding `games` count and totals of `columns` for each horizon, as `<horizon>_<column>`."""
    totals = {
        f"{horizon}_{column}": PrecedingTotal(column, days)
        for horizon, days in HORIZONS.items()
        for column in ("games", *columns)
    }
    return with_preceding_totals(
        lines.select("*", F.lit(1).alias("games")), ["player"], "game_date", totals
    ).rows()


def _smoothed_average(horizon: str, column: str, pseudocount: float) -> Column:
    """Return a per-game average with `pseudocount` zero-valued games added, which shrinks small samples toward 0."""
    return F.col(f"{horizon}_{column}") / (F.col(f"{horizon}_games") + pseudocount)


def _prior_weight(horizon: str, pseudocount: float) -> Column:
    """Return the prior's weight in the smoothed average. This feature lets a model learn a baseline for new players."""
    return pseudocount / (F.col(f"{horizon}_games") + pseudocount)


def _mean_or_default(df: DataFrame, value: Column, default: float) -> Column:
    (mean,) = df.agg(F.avg(value.cast("double"))).first()
    return F.lit(default if mean is None else mean)


def points_forecast(boxscore: DataFrame, games: DataFrame) -> DataFrame:
    """Predict each player's points in each game from scoring and minutes over several lookback windows."""
    points, season = F.col("PTS"), F.col("season")
    lines = get_dated_lines(boxscore, games).where(points.isNotNull())
    lines = lines.select(
        "player", "game_id", "game_date", season, "is_home", points, "minutes_played"
    )
    history_columns = [
        f"{horizon}_{column}" for horizon in HORIZONS for column in ("games", "PTS")
    ]
    features_df = _with_player_history(lines, "PTS", "minutes_played")
    features_df = features_df.select(
        "player",
        "game_id",
        season,
        "is_home",
        points,
        *history_columns,
        "year_minutes_played",
    )
    features_df, latest = materialize_with_metrics(features_df, season=F.max(season))

    features = [
        *(_smoothed_average(horizon, "PTS", 1) for horizon in HORIZONS),
        *(_prior_weight(horizon, 1) for horizon in HORIZONS),
        _smoothed_average("year", "minutes_played", 1),
        F.col("is_home").cast("int"),
    ]
    train_df = features_df.where(season < latest["season"])
    baseline = _mean_or_default(train_df, points, default=0.0)
    predicted = F.greatest(fit_linear(train_df, features, points, baseline), F.lit(0.0))
    return features_df.where(season == latest["season"]).select(
        "player",
        "game_id",
        points.alias("actual"),
        baseline.alias("baseline"),
        predicted.alias("predicted"),
    )


def _get_roster_entries(boxscore: DataFrame, results_df: DataFrame) -> Groups:
    """Return each team's listed players per game with the game's outcome, including players who did not play."""
    versions_df = parse_line_versions(boxscore)
    roster_df = (
        lookup_join(versions_df, results_df, "game_id", "inner")
        .withColumn("side", select_by_side(1, -1))
        .dropna(subset="side")
    )
    return Groups.of(roster_df, ["player"], counted_in=versions_df).aggregate(
        ["player", "game_id", "game_date", "side"],
        F.max(F.when(F.col("took_part"), F.col("PTS"))).alias("points"),
        F.max("minutes_played").alias("minutes"),
        F.max(F.col("side") * F.col("home_margin")).alias("margin"),
    )


def home_win_forecast(boxscore: DataFrame, games: DataFrame) -> DataFrame:
    """Predict the probability of a home win from the past performance of each team's listed players."""
    results_df = games.where(is_decided()).select(
        "game_id",
        "homeTeam",
        "awayTeam",
        F.col("seasonStartYear").alias("season"),
        F.col("gameDate").alias("game_date"),
        home_margin().alias("home_margin"),
    )
    results_df = results_df.dropna(subset=["season", "game_date"])
    player_features = {
        "usual_points": _smoothed_average("career", "points", 0.5),
        "usual_minutes": _smoothed_average("career", "minutes", 0.5),
        "usual_margin": _smoothed_average("career", "margin", 8),
        "recent_margin": _smoothed_average("year", "margin", 4),
        "unknown": _prior_weight("career", 0.5),
        "listed": F.lit(1),
    }
    home_away_diffs_df = (
        _with_player_history(
            _get_roster_entries(boxscore, results_df), "points", "minutes", "margin"
        )
        .groupBy("game_id")
        .agg(
            *(
                F.sum(F.col("side") * feature).alias(name)
                for name, feature in player_features.items()
            )
        )
    )
    features_df, latest = materialize_with_metrics(
        results_df.join(home_away_diffs_df, "game_id", "left"), season=F.max("season")
    )

    home_won = F.col("home_margin") > 0
    season = F.col("season")
    train_df = features_df.where(season < latest["season"])
    baseline = _mean_or_default(train_df, home_won, default=0.5)
    probability = fit_logistic(
        train_df, [F.col(name) for name in player_features], home_won, baseline
    )
    return features_df.where(season == latest["season"]).select(
        "game_id",
        home_won.alias("home_won"),
        baseline.alias("baseline"),
        probability.alias("probability"),
    )

"""Next-season forecasts of career-end risk and salary, based on a player's season stats."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hooplake.analytics.seasons import (
    MIN_QUALIFYING_GAMES,
    compute_season_totals_with_age,
    compute_season_salaries,
)
from hooplake.models.linear import fit_linear, fit_logistic
from hooplake.scratch import materialize_with_metrics

PRIME_AGE = 27
MAX_DOLLARS = 1e12


def _build_season_features() -> list[Column]:
    """Build age and performance features, clamping implausible ages caused by name collisions and typos."""
    years_past_prime = F.when(
        F.isnotnull("age"), F.greatest(F.least("age", F.lit(42)), F.lit(18)) - PRIME_AGE
    )
    points = F.greatest("avg_points", F.lit(0))
    return [
        years_past_prime,
        F.abs(years_past_prime),
        F.greatest(-3 - years_past_prime, F.lit(0)),
        F.isnull("age").cast("int"),
        points,
        F.log1p(points),
        F.col("minutes") / F.col("games"),
        F.ln("games"),
    ]


def career_end_risk(
    boxscore: DataFrame, games: DataFrame, player_info: DataFrame
) -> DataFrame:
    """Predict the probability that each qualifying player in the second-to-last season does not play in the next."""
    season = F.col("season")
    career_ended = F.col("gone")
    next_season = F.lead(season).over(Window.partitionBy("player").orderBy(season))
    player_seasons = compute_season_totals_with_age(
        boxscore, games, player_info
    ).select(
        "player",
        "season",
        "age",
        "games",
        "minutes",
        "avg_points",
        (~season.eqNullSafe(next_season - 1)).alias("gone"),
    )
    player_seasons, holdout = materialize_with_metrics(
        player_seasons, season=F.max(season) - 1
    )

    qualified = player_seasons.where(F.col("games") >= MIN_QUALIFYING_GAMES).dropna(
        subset="age"
    )
    risk = fit_logistic(
        qualified.where(season < holdout["season"]),
        _build_season_features(),
        career_ended,
        fallback=F.lit(0.5),
    )
    return qualified.where(season == holdout["season"]).select(
        "player", "season", "age", "gone", risk.alias("risk")
    )


def salary_estimate(
    boxscore: DataFrame, games: DataFrame, player_info: DataFrame, salaries: DataFrame
) -> DataFrame:
    """Return each player's latest-season salary and an estimate based on age and previous-season stats."""
    season = F.col("season")
    log_dollars = F.ln("dollars")
    previous_stats = (
        compute_season_totals_with_age(boxscore, games, player_info)
        .where(F.col("games") >= MIN_QUALIFYING_GAMES)
        .select(
            "player",
            F.try_add(season, F.lit(1)).alias("season"),
            "age",
            "games",
            "minutes",
            "avg_points",
        )
    )
    salaries_with_stats = (
        compute_season_salaries(salaries)
        .where("dollars > 0")
        .join(previous_stats, ["player", "season"])
    )
    salaries_with_stats, latest = materialize_with_metrics(
        salaries_with_stats, season=F.max(season)
    )

    training = salaries_with_stats.where(season < latest["season"])
    (mean_log_dollars,) = training.agg(F.avg(log_dollars)).first()
    baseline = F.lit(mean_log_dollars or 0.0)
    estimate = F.exp(
        fit_linear(training, [*_build_season_features(), season], log_dollars, baseline)
    )
    return salaries_with_stats.where(season == latest["season"]).select(
        "player",
        "season",
        "dollars",
        F.exp(baseline).alias("baseline_dollars"),
        F.least(F.greatest(estimate, F.lit(1.0)), F.lit(MAX_DOLLARS)).alias(
            "estimated_dollars"
        ),
    )

"""Empirical Bayes estimates of three-point skill, shrinking each player's accuracy toward the league mean."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.functions.numbers import log_gamma
from hooplake.plans.boxscore import clean_boxscore
from hooplake.scratch import cached, materialize

# Search bounds for the log odds of the mean and for log(alpha + beta). They are wide enough to come
# within 1e-4 of fits that have no finite optimum, such as when no player makes a shot.
_PARAM_BOUNDS = ((-30.0, 30.0), (-14.0, 22.0))
_GRID_RADIUS = 4
_MIN_STEP_SIZES = (0.002, 0.02)


def _log_likelihood(alpha: Column, beta: Column) -> Column:
    """Return one histogram row's contribution to the beta-binomial log-likelihood, omitting constant terms."""
    kind = F.col("kind")
    pseudocount = (
        F.when(kind == "made", alpha)
        .when(kind == "missed", beta)
        .otherwise(alpha + beta)
    )
    log_rising_factorial = log_gamma(pseudocount + F.col("shots")) - log_gamma(
        pseudocount
    )
    return (
        F.when(kind == "attempted", -1).otherwise(1)
        * F.col("players")
        * log_rising_factorial
    )


def fit_beta_prior(shooters: DataFrame) -> tuple[float, float]:
    """Return the maximum-likelihood alpha and beta for the players' `made` and `attempted` counts.

    The likelihood depends only on the histograms of makes, misses and attempts per player. Spark evaluates
    it over those histograms on a small grid, which is repeatedly recentered on its best point and refined.
    """
    histograms = (
        shooters.withColumn("missed", F.col("attempted") - F.col("made"))
        .unpivot([], ["made", "missed", "attempted"], "kind", "shots")
        .groupBy("kind", "shots")
        .agg(F.count("*").alias("players"))
    )
    log_odds = F.col("log_odds")
    log_total = F.col("log_total")
    alpha, beta = (F.exp(log_total) / (1 + F.exp(sign * log_odds)) for sign in (-1, 1))
    log_likelihood = F.sum(_log_likelihood(alpha, beta)).alias("fit")

    best, steps = (-0.5, 4.0), [0.25, 1.5]
    with cached(materialize(histograms)) as histograms:
        while True:
            axes = [
                sorted(
                    {
                        min(max(center + offset * step, low), high)
                        for offset in range(-_GRID_RADIUS, _GRID_RADIUS + 1)
                    }
                )
                for center, step, (low, high) in zip(
                    best, steps, _PARAM_BOUNDS, strict=True
                )
            ]
            grid = histograms.withColumn("log_odds", F.explode(F.lit(axes[0])))
            grid = grid.withColumn("log_total", F.explode(F.lit(axes[1])))
            scores = {
                (row[0], row[1]): row.fit
                for row in grid.groupBy(log_odds, log_total)
                .agg(log_likelihood)
                .collect()
            }
            if not scores:
                return 1.0, 1.0
            candidate = max(scores, key=scores.get)
            improved, best = scores[candidate] - scores[best] > 1e-6, candidate
            at_edge = [
                improved and value in (axis[0], axis[-1])
                for value, axis in zip(best, axes, strict=True)
            ]
            if any(at_edge):
                steps = [
                    step * 2 if is_edge else step
                    for step, is_edge in zip(steps, at_edge, strict=True)
                ]
            elif all(
                step <= min_step
                for step, min_step in zip(steps, _MIN_STEP_SIZES, strict=True)
            ):
                return math.exp(best[1]) / (1 + math.exp(-best[0])), math.exp(
                    best[1]
                ) / (1 + math.exp(best[0]))
            else:
                steps = [step / 6 for step in steps]


def estimate_three_point_skill(boxscore: DataFrame) -> DataFrame:
    """Estimate each shooter's true three-point accuracy from stat lines with valid makes and attempts."""
    made, attempted = F.col("FG3"), F.col("FG3A")
    is_valid = made.between(0, attempted)
    shooters = materialize(
        clean_boxscore(boxscore.where("playerName != ''"), counts=("FG3", "FG3A"))
        .groupBy("player")
        .agg(
            F.sum(F.when(is_valid, made)).alias("made"),
            F.sum(F.when(is_valid, attempted)).alias("attempted"),
        )
        .where("attempted > 0")
    )
    alpha, beta = fit_beta_prior(shooters)
    estimate = (F.col("made") + alpha) / (F.col("attempted") + alpha + beta)
    return shooters.withColumns(
        {"alpha": F.lit(alpha), "beta": F.lit(beta), "estimate": estimate}
    )

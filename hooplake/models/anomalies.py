"""Detect likely scraping errors in stat lines that pass all validation rules."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hooplake.functions.numbers import ratio_of_sums
from hooplake.operators.columns import with_computed_column
from hooplake.operators.dedupe import dedupe_by_max
from hooplake.operators.groups import Groups
from hooplake.operators.joins import lookup_join
from hooplake.plans.boxscore import clean_boxscore
from hooplake.plans.games import game_seasons
from hooplake.quality.rules import with_violation_reasons
from hooplake.scratch import materialize

# Counting stats with a steady per-minute rate. The validation rules constrain makes and points relative to these.
MONITORED_STATS = ("FGA", "FG3A", "FTA", "TRB", "AST", "STL", "BLK", "TOV", "PF")

# Prior strength: the minutes played at which a player's own rate and the prior have equal weight.
CAREER_PRIOR_MINUTES = 60
SEASON_PRIOR_MINUTES = 300

# Minimum number of stat lines in a player-season to estimate dispersion.
MIN_SPREAD_LINES = 10

# Rate floor for events with no recorded occurrences, so that every expected count is positive.
_MIN_RATE = 1e-6

# Bounds on playing time: 0:00 means under one second, and extreme values must not cause an overflow.
_MIN_MINUTES = 1 / 60
_MAX_MINUTES = 1e12

_LINE_COLUMNS = ("player", "game_id", "team", "season", "minutes_played")
_SUMMED_COLUMNS = ("minutes_played", *MONITORED_STATS)


def _get_valid_lines(boxscore: DataFrame, games: DataFrame) -> Groups:
    """Return deduplicated stat lines that pass validation.

    `teaches` flags the lines that contribute to the baselines: those whose minutes and counts are all in range.
    """
    valid_df = clean_boxscore(
        with_violation_reasons(boxscore).where("reasons = ''"), MONITORED_STATS
    )
    with_season_df = lookup_join(
        valid_df, game_seasons(games).hint("shuffle_hash"), "game_id"
    )
    player_groups = Groups.bounded(
        with_season_df, ["player"], counted_in=clean_boxscore(boxscore)
    )
    exposure = F.least(
        F.greatest("minutes_played", F.lit(_MIN_MINUTES)), F.lit(_MAX_MINUTES)
    )
    has_valid_counts = (
        F.least(*(F.coalesce(stat, F.lit(-1)) for stat in MONITORED_STATS)) >= 0
    )
    in_baseline = has_valid_counts & exposure.eqNullSafe(F.col("minutes_played"))
    return player_groups.transform(
        lambda df: df.distinct().withColumns(
            {"exposure": exposure, "teaches": in_baseline}
        )
    )


def _build_sum_terms() -> dict[str, Column]:
    """Return expressions for a stat line's contribution to each season total."""
    terms = {f"season_{name}": F.col(name) for name in _SUMMED_COLUMNS} | {
        "season_lines": F.lit(1)
    }
    terms |= {
        f"squares_{stat}": F.col(stat) / F.col("exposure") * F.col(stat)
        for stat in MONITORED_STATS
    }
    return {
        name: F.when(F.col("teaches"), term).otherwise(0)
        for name, term in terms.items()
    }


def _add_baselines_by_window(lines: DataFrame) -> DataFrame:
    """Add each player's season and career totals using window functions, without an extra shuffle."""
    terms = _build_sum_terms()
    season_window = Window.partitionBy("player", "season")
    career_window = Window.partitionBy("player")
    df = lines.withColumns(
        {name: F.sum(term).over(season_window) for name, term in terms.items()}
    )
    return df.withColumns(
        {
            f"career_{name}": F.sum(terms[f"season_{name}"]).over(career_window)
            for name in _SUMMED_COLUMNS
        }
    )


def _add_baselines_by_join(lines: DataFrame) -> DataFrame:
    """Add season and career totals using a join, for skewed player keys with too many rows for one task."""
    seasons_df = lines.groupBy("player", "season").agg(
        *(F.sum(term).alias(name) for name, term in _build_sum_terms().items())
    )
    career_window = Window.partitionBy("player")
    baselines_df = seasons_df.withColumns(
        {
            f"career_{name}": F.sum(f"season_{name}").over(career_window)
            for name in _SUMMED_COLUMNS
        }
    )
    return lookup_join(lines, baselines_df, ["player", "season"], match_nulls=True)


def _pearson_dispersion(stat: str) -> Column:
    """Return the Pearson dispersion of `stat` within a player-season. A value of 1 indicates Poisson variance."""
    total = F.col(f"season_{stat}")
    line_count = F.col("season_lines")
    chi_square = (
        F.try_divide(F.col(f"squares_{stat}") * F.col("season_minutes_played"), total)
        - total
    )
    return F.when(line_count >= MIN_SPREAD_LINES, chi_square / (line_count - 1))


def _compute_league_stats(lines: DataFrame) -> Row:
    """Compute each stat's league-wide per-minute `rate` and its `dispersion`, a median for robustness to outliers."""

    def aggregate_stat(stat: str) -> Column:
        rate = F.greatest(
            ratio_of_sums(f"season_{stat}", "season_minutes_played"), F.lit(_MIN_RATE)
        )
        dispersion = F.greatest(
            F.percentile_approx(_pearson_dispersion(stat), 0.5), F.lit(1.0)
        )
        return F.struct(
            rate.alias("rate"), F.round(dispersion, 1).alias("dispersion")
        ).alias(stat)

    return (
        lines.select("player", "season", *_build_sum_terms())
        .distinct()
        .agg(*map(aggregate_stat, MONITORED_STATS))
        .first()
    )


def _leave_one_out_total(period: str, name: str, value_column: str) -> Column:
    """Return a total excluding the current row, so that an outlier cannot bias its own baseline."""
    return F.col(f"{period}_{name}") - F.col(value_column) * F.col("teaches").cast(
        "int"
    )


def _unpivot_stats(lines: DataFrame, league_stats: Row) -> DataFrame:
    stack_args = (
        f"'{stat}', {stat}, season_{stat}, career_{stat}, {league_stats[stat].rate!r}D, {league_stats[stat].dispersion!r}D"
        for stat in MONITORED_STATS
    )
    stack_expr = F.expr(f"stack({len(MONITORED_STATS)}, {', '.join(stack_args)})")
    return lines.select(
        "*",
        stack_expr.alias(
            "stat", "observed", "season_count", "career_count", "rate", "dispersion"
        ),
    )


def _expected_count() -> Column:
    """Return the expected count for the minutes played, shrinking the season rate toward the career and league rates."""
    rate = F.col("rate")
    for period, prior_minutes in [
        ("career", CAREER_PRIOR_MINUTES),
        ("season", SEASON_PRIOR_MINUTES),
    ]:
        other_minutes = _leave_one_out_total(period, "minutes_played", "exposure")
        rate = (
            _leave_one_out_total(period, "count", "observed") + rate * prior_minutes
        ) / (other_minutes + prior_minutes)
    return F.when(F.col("observed") >= 0, rate * F.col("exposure"))


def _anomaly_score() -> Column:
    """Return the square root of the Poisson deviance (similar to a z-score), scaled for uncertainty and dispersion."""
    observed = F.col("observed")
    expected = F.col("expected")
    minutes = F.col("exposure")
    deviance = 2 * (
        F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0)
        - observed
        + expected
    )
    uncertainty_factor = 1 + 2 * minutes / (
        _leave_one_out_total("career", "minutes_played", "exposure")
        + CAREER_PRIOR_MINUTES
    )
    return F.sqrt(F.abs(deviance) / uncertainty_factor / F.col("dispersion"))


def detect_stat_line_anomalies(
    boxscore: DataFrame, games: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return valid stat lines with a count at least `threshold` standard deviations from the player's baseline.

    Each line appears once, with its most anomalous `stat`, the `observed` and `expected` counts, and the `score`.
    Scores are scaled down by the measured dispersion for stats that are overdispersed relative to a Poisson
    distribution, and are also reduced for players with little history. Negative counts are invalid and always
    reported. A line with no playing time is scored as if it had one second.
    """
    lines = materialize(
        _get_valid_lines(boxscore, games)
        .transform(_add_baselines_by_window, if_crowded=_add_baselines_by_join)
        .rows()
    )
    unpivoted_df = _unpivot_stats(lines, _compute_league_stats(lines))
    score = F.when(F.col("observed") < 0, threshold).otherwise(_anomaly_score())
    scored_df = with_computed_column(
        unpivoted_df, "expected", _expected_count()
    ).withColumn("score", score)
    anomalies_df = dedupe_by_max(
        scored_df.where(F.col("score") >= threshold),
        [*_LINE_COLUMNS, *MONITORED_STATS],
        ["score", "stat"],
    )
    return anomalies_df.select(*_LINE_COLUMNS, "stat", "observed", "expected", "score")

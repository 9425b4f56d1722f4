"""Tests for the models: scored rows, accuracy on held-out seasons, and data leakage."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hooplake.definitions import get_query_sql, inline_dependencies
from hooplake.models import (
    anomalies,
    game_forecasts,
    linear,
    queries,
    season_forecasts,
    skill,
    styles,
    win_probability,
)
from hooplake.plans.queries import play_events
from hooplake.quality.rules import with_violation_reasons
from hooplake.sources.lake import read_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    query_duckdb,
    make_df,
    make_raw_df,
    sample_lake_path,
    tuples,
)


def _load_reference_profiles(lake) -> pd.DataFrame:
    return (
        query_duckdb(lake, get_query_sql("style_profiles"))
        .to_pandas()
        .set_index("player")
    )


def test_similar_players(spark, lake):
    profiles = _load_reference_profiles(lake).drop(columns="line_count")
    result = (
        queries.similar_players(spark, lake).toPandas().sort_values(["player", "place"])
    )
    assert set(result.player) == set(profiles.index)
    true_neighbors = 0
    for player, rows in result.groupby("player"):
        distances = ((profiles - profiles.loc[player]) ** 2).sum(axis=1).drop(
            player
        ) ** 0.5
        assert rows.sort_values(["distance", "neighbor"]).place.tolist() == [
            1,
            2,
            3,
            4,
            5,
        ]
        assert rows.neighbor.is_unique
        assert rows.distance.tolist() == pytest.approx(
            distances[rows.neighbor].tolist(), abs=1e-6
        )
        true_neighbors += (rows.distance <= distances.nsmallest(5).max() + 1e-9).sum()
    assert true_neighbors >= 0.95 * len(result)


def test_style_clusters(spark, lake):
    profiles = _load_reference_profiles(lake)
    result = queries.player_style_clusters(spark, lake).toPandas().set_index("player")
    assert result.line_count.to_dict() == profiles.pop("line_count").to_dict()
    labels = result.loc[profiles.index, "style"]
    assert set(labels) == {0, 1, 2, 3, 4}
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - profiles.groupby(labels).mean().to_numpy(),
        axis=2,
    )
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert result.distance[profiles.index].tolist() == pytest.approx(
        assigned_distances, abs=1e-6
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.97
    assert len(assigned_distances) < 500 or np.mean(assigned_distances**2) <= 2.7


def _create_ten_games_per_player(spark, points_by_player):
    lines = [
        {"playerName": player, "PTS": str(points)}
        for player, points in points_by_player.items()
    ]
    return make_raw_df(spark, "boxscore", *lines * 10)


def test_style_models_handle_few_or_identical_profiles(spark):
    identical_df = _create_ten_games_per_player(
        spark, {"Ada": 10, "Ben": 10, "Cyd": 10}
    )
    assert_rows(
        styles.find_similar_players(identical_df).where("player = 'Ben'"),
        [("Ben", 1, "Ada", 0.0), ("Ben", 2, "Cyd", 0.0)],
    )
    assert_rows(
        styles.cluster_player_styles(identical_df).select("style", "distance"),
        [(0, 0.0)] * 3,
    )
    assert (
        styles.find_similar_players(
            _create_ten_games_per_player(spark, {"Ada": 10})
        ).count()
        == 0
    )

    skewed_points = {f"Ada {i}": 10 for i in range(60)} | {
        "Ben": 11,
        "Cyd": 12,
        "Dee": 13,
        "Eli": 5000,
    }
    assert (
        styles.cluster_player_styles(_create_ten_games_per_player(spark, skewed_points))
        .select("style")
        .distinct()
        .count()
        == 5
    )


def _mean_log_likelihood(shooters, alpha: float, beta: float) -> float:
    def log_beta(a: float, b: float) -> float:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    return np.mean(
        [
            log_beta(alpha + made, beta + (attempted - made))
            for made, attempted in shooters
        ]
    ) - log_beta(alpha, beta)


def _assert_best_fit(shooters, alpha: float, beta: float) -> None:
    fitted_mean = alpha / (alpha + beta)
    nearby_means = np.clip(fitted_mean + np.linspace(-0.02, 0.02, 9), 1e-9, 1 - 1e-9)
    means = [1e-9, 1 - 1e-9, *np.linspace(0.02, 0.98, 25), *nearby_means]
    concentrations = [
        *np.geomspace(1e-4, 1e7, 23),
        *(alpha + beta) * np.geomspace(0.5, 2, 7),
    ]
    best_score = max(
        _mean_log_likelihood(shooters, mean * c, (1 - mean) * c)
        for mean in means
        for c in concentrations
    )
    assert alpha > 0 and beta > 0
    assert _mean_log_likelihood(shooters, alpha, beta) >= best_score - 0.001


def test_three_point_skill(spark, lake):
    result = queries.three_point_skill_estimate(spark, lake)
    totals_sql = inline_dependencies(
        """-- uses: clean_boxscore
        SELECT player, sum(FG3)::BIGINT AS made, sum(FG3A)::BIGINT AS attempted FROM clean_boxscore
        WHERE player IS NOT NULL AND FG3 BETWEEN 0 AND FG3A GROUP BY player HAVING attempted > 0"""
    )
    assert_matches_sql(result.select("player", "made", "attempted"), lake, totals_sql)
    rows = result.collect()
    ((alpha, beta),) = {(row.alpha, row.beta) for row in rows}
    _assert_best_fit([(row.made, row.attempted) for row in rows], alpha, beta)
    assert all(
        row.estimate
        == pytest.approx((row.made + alpha) / (row.attempted + alpha + beta))
        for row in rows
    )


@pytest.mark.parametrize(
    "shooters",
    [
        pytest.param([(0, 5), (0, 900)], id="nobody scores"),
        pytest.param([(5, 5), (70, 70)], id="nobody misses"),
        pytest.param([(0, 40), (40, 40), (0, 9)], id="all or nothing"),
        pytest.param([(3500, 10_000), (350, 1000), (35, 100)], id="all alike"),
        pytest.param([(1, 1)], id="one shot"),
    ],
)
def test_skill_prior_without_finite_optimum(spark, shooters):
    _assert_best_fit(
        shooters,
        *skill.fit_beta_prior(
            make_df(spark, shooters, "made BIGINT, attempted BIGINT")
        ),
    )


SCORED_ROW_CHECKS = {
    "points_forecast": (
        "predicted",
        "predicted BETWEEN 0 AND 1e9",
        """-- uses: player_game_log
        SELECT player, game_id, PTS AS actual, coalesce(avg(PTS) FILTER (NOT latest) OVER (), 0) AS baseline
        FROM (SELECT *, season = max(season) OVER () AS latest FROM player_game_log WHERE PTS IS NOT NULL)
        QUALIFY latest""",
    ),
    "home_win_forecast": (
        "probability",
        "probability BETWEEN 0 AND 1",
        """SELECT game_id, home_won, coalesce(avg(home_won::INTEGER) FILTER (NOT latest) OVER (), 0.5) AS baseline
        FROM (SELECT *, pointsHome > pointsAway AS home_won, seasonStartYear = max(seasonStartYear) OVER () AS latest
              FROM games WHERE pointsHome <> pointsAway AND seasonStartYear IS NOT NULL AND gameDate IS NOT NULL)
        QUALIFY latest""",
    ),
    "career_end_risk": (
        "risk",
        "risk BETWEEN 0 AND 1",
        """-- uses: player_season_lines
        SELECT player, season, age,
               NOT EXISTS (FROM player_season_lines WHERE player = line.player AND season = line.season + 1) AS gone
        FROM player_season_lines AS line
        WHERE games >= 5 AND age IS NOT NULL AND season = (SELECT max(season) - 1 FROM player_season_lines)""",
    ),
    "in_game_win_probability": (
        "probability",
        "probability BETWEEN 0 AND 1",
        """-- uses: play_events
        WITH plays AS (
            SELECT *, pointsHome > pointsAway AS home_won, seasonStartYear = max(seasonStartYear) OVER () AS latest
            FROM play_events JOIN games USING (game_id)
            WHERE pointsHome <> pointsAway AND seasonStartYear IS NOT NULL)
        SELECT game_id, play_no,
               (sum(CASE team WHEN homeTeam THEN points WHEN awayTeam THEN -points ELSE 0 END)
                OVER (PARTITION BY game_id ORDER BY play_no))::BIGINT AS margin,
               home_won,
               (SELECT coalesce(avg(home_won::INT), 0.5)
                FROM (SELECT DISTINCT game_id, home_won FROM plays WHERE NOT latest)) AS baseline
        FROM plays WHERE latest""",
    ),
    "salary_estimate": (
        "estimated_dollars",
        "estimated_dollars BETWEEN 1 AND 1e12",
        """-- uses: salary_per_point, player_season_lines
        SELECT player, season, dollars,
               exp(coalesce(avg(ln(dollars)) FILTER (NOT latest) OVER (), 0)) AS baseline_dollars
        FROM (SELECT pay.*, pay.season = max(pay.season) OVER () AS latest
              FROM salary_per_point AS pay
              JOIN player_season_lines AS line ON line.player = pay.player AND line.season = pay.season - 1
              WHERE dollars > 0 AND line.games >= 5)
        QUALIFY latest""",
    ),
}


@pytest.mark.parametrize(
    ("name", "truth", "prediction", "baseline", "most"),
    [
        ("points_forecast", "actual", "predicted", "baseline", 0.75),
        ("home_win_forecast", "int(home_won)", "probability", "baseline", 0.95),
        ("in_game_win_probability", "int(home_won)", "probability", "baseline", 0.9),
        (
            "salary_estimate",
            "ln(dollars)",
            "ln(estimated_dollars)",
            "ln(baseline_dollars)",
            0.7,
        ),
    ],
)
def test_forecast_beats_baseline(spark, name, truth, prediction, baseline, most):
    result = getattr(queries, name)(spark, sample_lake_path("sf0.1"))
    errors = result.selectExpr(
        *(f"avg(pow({truth} - {estimate}, 2))" for estimate in (prediction, baseline))
    ).first()
    assert errors[0] <= most * errors[1]


def test_late_game_win_probability_has_low_error(spark):
    result = queries.in_game_win_probability(spark, sample_lake_path("sf0.1"))
    late_plays = play_events(spark, sample_lake_path("sf0.1")).where(
        "period >= 4 AND seconds_left <= 120"
    )
    error_exprs = (
        f"avg(pow(int(home_won) - {estimate}, 2))"
        for estimate in ("probability", "baseline")
    )
    error, baseline_error = (
        result.join(late_plays, ["game_id", "play_no"]).selectExpr(*error_exprs).first()
    )
    assert error <= 0.35 * baseline_error


def test_win_probability_ignores_future_plays_and_outcome(spark):
    plays, games = read_tables(spark, sample_lake_path("sf0.01"), "play_data", "games")
    holdout_ids = [
        game_id
        for (game_id,) in games.where("seasonStartYear = 2021")
        .select("game_id")
        .collect()
    ]
    truncated_plays = plays.where(
        (F.col("playNo") <= 200) | ~F.col("game_id").isin(holdout_ids)
    )
    flipped_home_points = F.expr(
        "if(seasonStartYear = 2021, 2 * pointsAway - pointsHome, pointsHome)"
    )
    modified_games = games.withColumn("pointsHome", flipped_home_points)
    expected = tuples(
        win_probability.predict_win_probability(plays, games)
        .where("play_no <= 200")
        .drop("home_won")
    )
    assert expected
    assert_rows(
        win_probability.predict_win_probability(truncated_plays, modified_games).drop(
            "home_won"
        ),
        expected,
        rel_tol=1e-6,
    )


def test_models_fit_on_ten_rows(spark):
    df = spark.range(10)
    features = [F.col("id"), *(F.hash("id", F.lit(salt)) % 5 for salt in range(7))]
    prediction = linear.fit_linear(df, features, 3 * F.col("id"), F.lit(0.0))
    probability = linear.fit_logistic(df, features, F.col("id") > 4, F.lit(0.5))
    assert_rows(
        df.select(F.round(prediction), probability > 0.5),
        [(3.0 * i, i > 4) for i in range(10)],
    )


@pytest.mark.parametrize("fit", [linear.fit_linear, linear.fit_logistic])
def test_constant_features_predict_mean(spark, fit):
    df = spark.range(2)
    assert_rows(
        df.select(fit(df, [F.lit(1), F.lit(None)], F.col("id"), F.lit(9.0))),
        [(0.5,)] * 2,
        rel_tol=1e-3,
    )


def test_career_end_risk_meets_auc_threshold(spark):
    result = queries.career_end_risk(spark, sample_lake_path("sf0.1")).toPandas()
    positives = result.gone.sum()
    negatives = (~result.gone).sum()
    auc = (result.risk.rank()[result.gone].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
    assert auc >= 0.62


def test_game_forecasts_ignore_same_day_and_future_data(spark):
    boxscore, games = read_tables(
        spark, sample_lake_path("sf0.001"), "boxscore", "games"
    )
    days = sorted(
        day
        for (day,) in games.where("seasonStartYear = 2021")
        .select("gameDate")
        .dropna()
        .collect()
    )
    cutoff: date = days[len(days) // 2]
    from_cutoff, through_cutoff = (
        F.col("game_id").isin(
            [
                game_id
                for (game_id,) in games.where(condition).select("game_id").collect()
            ]
        )
        for condition in (F.col("gameDate") >= cutoff, F.col("gameDate") <= cutoff)
    )
    modified_games = games.withColumn(
        "pointsHome", F.col("pointsHome") + F.when(from_cutoff, 500).otherwise(0)
    )
    modified_points = F.when(
        from_cutoff & F.col("PTS").rlike("^[0-9]+$"), "77"
    ).otherwise(F.col("PTS"))
    modified_minutes = F.when(
        from_cutoff & F.col("MP").contains(":"), "1:00"
    ).otherwise(F.col("MP"))
    modified_boxscore = boxscore.withColumns(
        {"PTS": modified_points, "MP": modified_minutes}
    )

    label_cols = {
        game_forecasts.points_forecast: "actual",
        game_forecasts.home_win_forecast: "home_won",
    }
    for forecast, label_col in label_cols.items():
        expected = tuples(
            forecast(boxscore, games).where(through_cutoff).drop(label_col)
        )
        assert expected
        assert_rows(
            forecast(modified_boxscore, modified_games)
            .where(through_cutoff)
            .drop(label_col),
            expected,
            rel_tol=1e-6,
        )


def test_salary_estimate_has_no_target_leakage(spark):
    *tables, salaries = read_tables(
        spark,
        sample_lake_path("sf0.001"),
        "boxscore",
        "games",
        "player_info",
        "salaries",
    )
    inflated_df = salaries.withColumn(
        "salary", F.expr("if(seasonStartYear = 2021, salary || '0', salary)")
    )
    before, after = (
        season_forecasts.salary_estimate(*tables, df).drop("dollars")
        for df in (salaries, inflated_df)
    )
    assert_rows(after, tuples(before), rel_tol=1e-6)


def test_forecasts_fall_back_to_baseline_without_prior_season(spark):
    boxscore = make_raw_df(spark, "boxscore", {"PTS": "9"})
    games = make_raw_df(spark, "games", {})
    assert_rows(
        game_forecasts.points_forecast(boxscore, games), [("Ada", 1, 9, 0.0, 0.0)]
    )
    assert_rows(
        game_forecasts.home_win_forecast(boxscore, games), [(1, True, 0.5, 0.5)]
    )


def test_anomaly_detection_uses_per_player_baseline(spark):
    guard_lines = [
        {"game_id": game, "playerName": "Guard", "TRB": str(1 + game % 3)}
        for game in range(200)
    ]
    center_lines = [
        {"game_id": game, "playerName": "Center", "TRB": str(16 + game % 7)}
        for game in range(200)
    ]
    # Synthetic errors: 21 rebounds is an outlier only for the guard, and the last line already fails a validation rule.
    injected = [
        {"game_id": 900, "playerName": "Guard", "TRB": "21"},
        {"game_id": 900, "playerName": "Guard", "TRB": "21"},
        {"game_id": 900, "playerName": "Center", "TRB": "21"},
        {"game_id": 901, "playerName": "Center", "TRB": "18", "STL": "-3"},
        {"game_id": 902, "playerName": "Guard", "TRB": "n/a"},
        {"game_id": 903, "playerName": "Guard", "TRB": "40", "PTS": "1"},
    ]
    result = anomalies.detect_stat_line_anomalies(
        make_raw_df(spark, "boxscore", *guard_lines, *center_lines, *injected),
        make_raw_df(spark, "games", {}),
    )
    assert_rows(
        result.select("player", "game_id", "stat", "observed"),
        [("Guard", 900, "TRB", 21), ("Center", 901, "STL", -3)],
    )


def test_points_with_zero_minutes_are_flagged(spark):
    normal_lines = [
        {"game_id": game, "FG": "4", "FGA": "9", "PTS": "8"} for game in range(30)
    ]
    # A synthetic error, a valid line for a player subbed in at the buzzer, and a minutes value that overflows.
    injected = [
        {"game_id": 90, "MP": "0:00", "FG": "40", "FGA": "80", "PTS": "80"},
        {"game_id": 91, "MP": "0:00"},
    ]
    injected += [{"game_id": 92, "MP": "9" * 400 + ":00"}]
    result = anomalies.detect_stat_line_anomalies(
        make_raw_df(spark, "boxscore", *normal_lines, *injected),
        make_raw_df(spark, "games", {}),
    )
    assert_rows(result.select("game_id", "stat"), [(90, "FGA"), (92, "FGA")])


def test_stat_with_high_variance_for_all_players_is_not_flagged(spark):
    lines = [
        {"game_id": game, "playerName": player, "TRB": str(40 * (game % 2))}
        for game in range(40)
        for player in "ABC"
    ]
    assert anomalies.detect_stat_line_anomalies(
        make_raw_df(spark, "boxscore", *lines), make_raw_df(spark, "games", {})
    ).isEmpty()


def test_detects_injected_errors_with_few_false_positives(spark):
    boxscore, games = read_tables(
        spark, sample_lake_path("sf0.01"), "boxscore", "games"
    )
    # Simulate a scraping error: repeat the assists digit in one game out of fifty.
    should_corrupt = F.expr("game_id % 50 = 0 AND AST RLIKE '^[2-9]$'")
    assists = F.when(should_corrupt, F.repeat("AST", 2)).otherwise(F.col("AST"))
    corrupted_df = boxscore.withColumns({"planted": should_corrupt, "AST": assists})
    injected = set(
        tuples(
            with_violation_reasons(corrupted_df)
            .where("planted AND reasons = ''")
            .select("playerName", "game_id")
        )
    )
    flagged = set(
        tuples(
            anomalies.detect_stat_line_anomalies(corrupted_df, games).select(
                "player", "game_id"
            )
        )
    )
    assert len(injected & flagged) >= 0.9 * len(injected) > 100
    assert len(flagged - injected) <= 0.002 * boxscore.count()

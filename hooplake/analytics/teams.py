"""Team and coach reports. Team is a low-cardinality key, so no step shuffles all of a team's rows to one partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hooplake.operators.dedupe import dedupe_by_key
from hooplake.operators.groups import Groups
from hooplake.operators.joins import lookup_join
from hooplake.operators.sequences import running_count, with_running_aggregates
from hooplake.plans.games import game_sides, has_two_teams, is_decided
from hooplake.scratch import materialize_with_metrics


def get_top_performances(stats: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each team's highest-scoring stat lines from the stored analysis table. Ties share a rank and are all kept.

    Ranks are derived from row counts per team and score. The lowest qualifying score is then pushed down as a
    filter to the second scan, which reads only the first pages of each file because of the table's sort order.
    """
    score_counts = (
        stats.where("team IS NOT NULL AND PTS IS NOT NULL")
        .groupBy("team", "PTS")
        .agg(F.count("*").alias("lines"))
    )
    higher_score_count = F.sum("lines").over(
        Window.partitionBy("team").orderBy(F.desc("PTS"))
    ) - F.col("lines")
    top_scores = score_counts.withColumn("place", higher_score_count + 1).where(
        F.col("place") <= top_n
    )
    top_scores, metrics = materialize_with_metrics(top_scores, lowest=F.min("PTS"))
    return lookup_join(
        stats.where(F.col("PTS") >= metrics["lowest"]),
        top_scores,
        ["team", "PTS"],
        "inner",
    ).select(
        "team",
        F.col("place").cast("int"),
        "player",
        "game_id",
        "PTS",
        "minutes_played",
        "career_start",
    )


def compute_standings(games: DataFrame) -> DataFrame:
    """Compute regular-season standings, including each team's point totals and longest winning streak."""
    eligible_games = games.where(F.col("isRegular") & has_two_teams() & is_decided())
    team_games = (
        game_sides(eligible_games)
        .dropna(subset=["season", "game_date"])
        .drop("side", "opponent")
    )
    is_win = F.col("points_for") > F.col("points_against")
    group_keys = ["season", "team"]
    with_streak_ids = with_running_aggregates(
        Groups.of(team_games, group_keys),
        group_keys,
        ["game_date", "game_id"],
        {"run": running_count(~is_win)},
    )
    streaks = with_streak_ids.aggregate(
        [*group_keys, "run"],
        F.count_if(is_win).alias("wins"),
        F.count_if(~is_win).alias("losses"),
        F.sum("points_for").alias("points_for"),
        F.sum("points_against").alias("points_against"),
    ).rows()
    sum_cols = ("wins", "losses", "points_for", "points_against")
    standings = streaks.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        (F.sum("wins") / F.sum(F.col("wins") + F.col("losses"))).alias("win_share"),
        F.max("wins").alias("longest_win_run"),
    )
    rank = F.rank().over(Window.partitionBy("season").orderBy(F.desc("win_share")))
    return standings.select(
        *group_keys, *sum_cols, "win_share", rank.alias("place"), "longest_win_run"
    )


def coach_records(coaches: DataFrame, games: DataFrame) -> DataFrame:
    """Compute each head coach's win-loss record. If tenures overlap, the game is attributed to the one that began last.

    Results are pre-aggregated by team and date, so the range join scales with the number of dates, not games.
    """
    is_win = F.col("points_for") > F.col("points_against")
    daily_results = (
        game_sides(games.where(is_decided()))
        .where("team != '' AND game_date IS NOT NULL")
        .groupBy("team", "game_date")
        .agg(F.count_if(is_win).alias("wins"), F.count_if(~is_win).alias("losses"))
    )
    tenures = coaches.where("coachType = 'Head' AND coachName IS NOT NULL").distinct()
    game_date = F.col("game_date")
    join_condition = (F.col("team") == F.col("teamName")) & game_date.between(
        F.col("startDate"), F.coalesce("endDate", game_date)
    )
    coach_results = dedupe_by_key(
        daily_results.join(tenures, join_condition, "left"),
        ["team", "game_date"],
        [F.desc("startDate"), F.asc("coachName")],
    )
    return coach_results.groupBy(F.col("coachName").alias("coach"), "team").agg(
        F.sum("wins").alias("wins"),
        F.sum("losses").alias("losses"),
        F.min(game_date).alias("first_date"),
        F.max(game_date).alias("last_date"),
    )

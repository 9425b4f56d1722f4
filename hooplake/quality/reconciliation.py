"""Reconciliation and referential integrity checks across lake tables."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.functions.text import strip_marker
from hooplake.operators.groups import Groups
from hooplake.operators.joins import lookup_join
from hooplake.operators.sieve import split_candidate_matches
from hooplake.plans.boxscore import (
    LINE_KEY,
    current_lines,
    current_versions,
    parse_line_versions,
)
from hooplake.plans.games import game_sides
from hooplake.plans.plays import events_by_game, play_events


def score_reconciliation(
    boxscore: DataFrame, games: DataFrame, play_data: DataFrame
) -> DataFrame:
    """Compare each team's listed score with its box score and play log totals, reporting the status in `verdict`."""
    join_keys = ["game_id", "team"]
    lines = Groups.of(parse_line_versions(boxscore), ["game_id"]).transform(
        current_versions
    )
    box_totals = lines.aggregate(join_keys, F.sum("PTS").alias("box_points")).rows()
    play_totals = (
        events_by_game(play_data)
        .aggregate(join_keys, F.sum("points").alias("play_points"))
        .rows()
    )
    listed_pts = F.col("points_for")
    box_pts = F.col("box_points")
    play_pts = F.col("play_points")
    status = (
        F.when(listed_pts.isNull(), "no_score")
        .when(box_pts.isNull(), "no_lines")
        .when(box_pts != listed_pts, "box_differs")
        .when(play_pts != listed_pts, "plays_differ")
        .otherwise("agrees")
    )
    return (
        game_sides(games)
        .join(box_totals, join_keys, "left")
        .join(play_totals, join_keys, "left")
        .select(
            "game_id",
            "side",
            "team",
            listed_pts.alias("listed_points"),
            box_pts,
            play_pts,
            status.alias("verdict"),
        )
    )


def reconcile_shots(boxscore: DataFrame, play_data: DataFrame) -> DataFrame:
    """Return players whose shots, free throws or points differ between the box score and the play log.

    Only games with a play log are checked. This traces a score mismatch to the line or plays that need to be
    scraped again. A shooter with no box score line is returned with null box score stats.
    """
    logged_games = play_data.select("game_id").distinct()
    candidate_lines, _ = split_candidate_matches(boxscore, logged_games, ["game_id"])
    lines = current_lines(
        lookup_join(candidate_lines, logged_games, "game_id", "inner")
    )
    metrics = {
        "shots": ("FGA", F.count_if(F.col("kind") == "shot")),
        "free_throws": ("FTA", F.count_if(F.col("kind") == "free_throw")),
        "points": ("PTS", F.sum("points")),
    }
    box_stats = lines.select(
        *LINE_KEY,
        *(F.col(column).alias(f"box_{name}") for name, (column, _) in metrics.items()),
    )
    play_stats = (
        play_events(play_data, kinds=["shot", "free_throw"])
        .groupBy(*LINE_KEY)
        .agg(*(total.alias(f"play_{name}") for name, (_, total) in metrics.items()))
    )
    joined = box_stats.join(play_stats, list(LINE_KEY), "full").fillna(
        0, [f"play_{name}" for name in metrics]
    )
    return joined.where(
        reduce(or_, (~F.equal_null(f"box_{name}", f"play_{name}") for name in metrics))
    )


def _summarize_orphans(
    df: DataFrame, table: str, column: str, parent_keys: DataFrame
) -> DataFrame:
    """Return one summary row checking `column` against single-column `parent_keys`. Joins only distinct values."""
    value_counts = df.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("uses")
    )
    distinct_keys = (
        parent_keys.toDF("value").distinct().withColumn("found", F.lit(True))
    )
    is_blank = F.coalesce(F.col("value").cast("string"), F.lit("")) == ""
    is_orphan = ~is_blank & F.isnull("found")
    return value_counts.join(distinct_keys, "value", "left").agg(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.zeroifnull(F.sum("uses")).alias("row_count"),
        F.zeroifnull(F.sum(F.when(is_blank, F.col("uses")))).alias("blank_rows"),
        F.zeroifnull(F.sum(F.when(is_orphan, F.col("uses")))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_values"),
    )


def build_orphan_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the blank and orphaned values in each game, player and team foreign key."""
    game_ids = tables["games"].select("game_id")
    players = tables["player_info"].select(strip_marker("playerName"))
    teams = game_sides(tables["games"]).select("team")
    foreign_keys = [
        ("boxscore", "game_id", game_ids),
        ("play_data", "game_id", game_ids),
        ("boxscore", "playerName", players),
        ("salaries", "playerName", players),
        ("boxscore", "teamName", teams),
        ("coaches", "teamName", teams),
    ]
    reports = (
        _summarize_orphans(tables[table], table, column, parent)
        for table, column, parent in foreign_keys
    )
    return reduce(DataFrame.unionByName, reports)

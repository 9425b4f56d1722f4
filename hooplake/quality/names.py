"""Entity resolution for player names: unmatched names, misspellings and players who share a name."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.functions.text import fold_name, strip_marker
from hooplake.functions.times import season_end_year
from hooplake.operators.graph import connected_components
from hooplake.operators.joins import lookup_join
from hooplake.operators.similarity import (
    build_one_edit_edges,
    short_key,
    edit_distance_join,
)
from hooplake.plans.boxscore import clean_boxscore
from hooplake.plans.games import get_dated_lines
from hooplake.plans.players import RECORD_COLUMNS, parse_player_records
from hooplake.scratch import materialize


def _get_known_player_names(player_info: DataFrame) -> DataFrame:
    return parse_player_records(player_info).select("player").dropna().distinct()


def find_unmatched_players(boxscore: DataFrame, player_info: DataFrame) -> DataFrame:
    """Return box score names with no matching career, with the reason and their line, game and point totals."""
    known_names = _get_known_player_names(player_info)
    lines = clean_boxscore(boxscore, counts=["PTS"]).where(F.isnotnull("player"))
    unmatched = (
        lookup_join(lines, known_names, "player", "anti")
        .groupBy("player")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("game_id").alias("games"),
            F.sum("PTS").alias("points"),
        )
        .withColumn("unmarked", strip_marker("player"))
    )
    all_names = player_info.select(
        strip_marker("playerName").alias("player"), F.lit(True).alias("on_file")
    ).distinct()
    unmarked_names = known_names.select(
        F.col("player").alias("unmarked"), F.lit(True).alias("matches_unmarked")
    )
    reason = F.when(F.col("on_file"), "no_birth_date").when(
        F.col("matches_unmarked"), "marker"
    )
    return (
        unmatched.join(all_names, "player", "left")
        .join(unmarked_names, "unmarked", "left")
        .select(
            "player",
            reason.otherwise("unknown_name").alias("reason"),
            "line_count",
            "games",
            "points",
        )
    )


def propose_matches(boxscore: DataFrame, player_info: DataFrame) -> DataFrame:
    """Fuzzy match each unmatched box score name to player records within edit distance 2 after normalization."""
    known_names = _get_known_player_names(player_info)
    names = clean_boxscore(boxscore, counts=()).select("player").dropna().distinct()
    unmatched = materialize(
        names.join(known_names, "player", "anti").withColumn(
            "wanted", fold_name("player")
        )
    )
    spellings = known_names.groupBy(fold_name("player").alias("known")).agg(
        F.min("player").alias("best_match"), F.count("*").alias("records")
    )
    best_matches = (
        lookup_join(
            edit_distance_join(unmatched, "wanted", spellings, "known"),
            spellings,
            "known",
            "inner",
        )
        .groupBy("wanted")
        .agg(
            F.min(F.struct("distance", "best_match")).alias("nearest"),
            F.sum("records").alias("candidates"),
        )
    )
    return lookup_join(unmatched, best_matches, "wanted").select(
        "player",
        "nearest.best_match",
        "nearest.distance",
        F.zeroifnull("candidates").alias("candidates"),
    )


def cluster_player_names(*tables: DataFrame) -> DataFrame:
    """Cluster the `playerName` values in `tables` into connected components of normalized names one edit apart.

    The most frequent spelling in each cluster becomes its `standard_name`.
    """
    all_names = reduce(
        DataFrame.unionByName,
        (table.select(F.col("playerName").alias("name")) for table in tables),
    )
    name_counts = materialize(
        all_names.groupBy("name").agg(F.count("*").alias("mentions"))
    )
    normalized = F.col("folded")
    names = (
        name_counts.withColumn("folded", fold_name("name"))
        .where(normalized != "")
        .withColumn("node", short_key(normalized))
    )

    components = connected_components(build_one_edit_edges(names, "folded"))
    labeled = lookup_join(names, components, "node").withColumn(
        "component", F.coalesce("component", "node")
    )
    clusters = labeled.groupBy("component").agg(
        F.min_by("name", F.struct(-F.col("mentions"), "name")).alias("standard_name"),
        F.count("*").alias("spellings"),
    )
    return lookup_join(labeled, clusters, "component").select(
        "name", "mentions", "standard_name", "spellings"
    )


def resolve_namesakes(
    boxscore: DataFrame, games: DataFrame, player_info: DataFrame
) -> DataFrame:
    """Disambiguate players who share a name by assigning each game to the career that spans its season.

    The match depends only on name and season, so it is computed once per pair and joined back to the games.
    """
    careers = (
        parse_player_records(player_info)
        .groupBy("player", "career_start", "birth_date")
        .agg(F.max("career_end").alias("career_end"))
    )
    ambiguous_names = materialize(
        careers.groupBy(F.col("player").alias("playerName")).count().where("count > 1")
    )
    ambiguous_lines = lookup_join(boxscore, ambiguous_names, "playerName", "semi")
    appearances = materialize(
        get_dated_lines(ambiguous_lines, games)
        .rows()
        .select("player", "game_id", "season")
    )

    in_career_range = season_end_year(F.col("season")).between(
        F.col("career_start"), F.col("career_end")
    )
    career_matches = (
        lookup_join(
            appearances.select("player", "season").distinct(),
            careers,
            "player",
            "inner",
        )
        .groupBy("player", "season")
        .agg(
            F.count("*").alias("careers"),
            F.count_if(in_career_range).alias("fitting"),
            F.max(
                F.when(
                    in_career_range,
                    F.struct("career_start", "birth_date", "career_end"),
                )
            ).alias("chosen"),
        )
    )
    return lookup_join(appearances, career_matches, ["player", "season"]).select(
        "player",
        "game_id",
        "season",
        "careers",
        "fitting",
        *(f"chosen.{name}" for name in RECORD_COLUMNS),
    )

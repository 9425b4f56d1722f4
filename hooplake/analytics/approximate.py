"""Approximate aggregations using bounded-size sketches, where an exact result would require shuffling every row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.operators.joins import lookup_join
from hooplake.plans.boxscore import clean_boxscore
from hooplake.plans.games import game_seasons
from hooplake.quality.profile import SKETCH_BITS
from hooplake.sources.parquet import CREATE_MODE, write_parquet

QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}
SPREAD_STATS = ("PTS", "FG3A", "minutes_played")

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def write_player_sketches(
    boxscore: DataFrame, games: DataFrame, output_path: str, mode: str = CREATE_MODE
) -> None:
    """Write the stat line count and a HyperLogLog sketch of player names for each team and season."""
    stat_lines = lookup_join(
        clean_boxscore(boxscore, counts=()), game_seasons(games), "game_id", "inner"
    )
    sketches = (
        stat_lines.dropna(subset=["player", "team", "season"])
        .groupBy("team", "season")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("player", SKETCH_BITS).alias("players"),
        )
    )
    write_parquet(sketches, output_path, mode)


def estimate_distinct_players(spark: SparkSession, sketches_path: str) -> DataFrame:
    """Estimate distinct players per team and season, per team, per season and overall, using only stored sketches."""
    players_estimate = F.hll_sketch_estimate(F.hll_union_agg("players")).alias(
        "players_estimate"
    )
    return (
        spark.read.parquet(sketches_path)
        .cube("team", "season")
        .agg(F.sum("line_count").alias("line_count"), players_estimate)
    )


def estimate_stat_quantiles(boxscore: DataFrame) -> DataFrame:
    """Estimate each team's quantiles of points, three-point attempts and minutes per stat line."""
    summaries = (
        F.struct(
            F.lit(stat).alias("stat"),
            F.count(stat).alias("value_count"),
            F.percentile_approx(
                F.col(stat).cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("at"),
        )
        for stat in SPREAD_STATS
    )
    quantiles = (F.col("at")[index].alias(name) for index, name in enumerate(QUANTILES))
    return (
        clean_boxscore(boxscore, counts=("PTS", "FG3A"))
        .groupBy("team")
        .agg(F.array(*summaries).alias("summaries"))
        .select("team", F.inline("summaries"))
        .where("value_count > 0")
        .select("team", "stat", "value_count", *quantiles)
    )

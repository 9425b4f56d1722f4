"""Dashboard metrics.

Every metric accepts the analysis table. The scoring metrics need only cleaned lines and the career metrics only
`careers_with_games`, which avoids the join when the table is not materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hooplake.functions.numbers import band_start, ratio_of_sums
from hooplake.operators.joins import lookup_join
from hooplake.operators.skew import get_shuffle_partitions

AGE_COLUMNS = ("career_start_age", "career_end_age")

# The cube dimensions (dashboard filters) and the bit each sets in the `rolled_up` grouping ID when rolled up.
CUBE_BITS = {"team": 4, "season": 2, "is_regular": 1}


def player_metrics(lines: DataFrame, *career_columns: str) -> DataFrame:
    """Compute points per game and three-point accuracy per player, keeping `career_columns`. Supports streaming."""
    return lines.groupBy("player", *career_columns).agg(
        F.count("PTS").alias("games"),
        F.avg("PTS").alias("avg_points"),
        F.sum("FG3").alias("made"),
        F.sum("FG3A").alias("attempted"),
        ratio_of_sums("FG3", "FG3A").alias("accuracy"),
    )


def avg_points_per_game(lines: DataFrame) -> DataFrame:
    """Compute each player's average points, ignoring lines with null points."""
    return player_metrics(lines).select("player", "games", "avg_points")


def three_point_accuracy(lines: DataFrame) -> DataFrame:
    """Compute each player's three-pointers made over attempted, as a ratio of sums rather than a mean of ratios."""
    return player_metrics(lines).select("player", "made", "attempted", "accuracy")


def career_duration_distribution(stats: DataFrame) -> DataFrame:
    """Count distinct players for each non-null career duration."""
    non_null_stats = stats.where(F.col("career_duration").isNotNull())
    return non_null_stats.groupBy("career_duration").agg(
        F.count_distinct("player").alias("players")
    )


def age_breakdown(
    stats: DataFrame, age_columns: Sequence[str] = AGE_COLUMNS, band_width: int = 5
) -> DataFrame:
    """Compute the count and share of players per band of `band_width` years, for each of `age_columns`."""
    band_counts = (
        stats.select("player", *age_columns)
        .distinct()
        .unpivot("player", list(age_columns), "age_column", "age")
        .where(F.col("age").isNotNull())
        .groupBy("age_column", band_start(F.col("age"), band_width).alias("age_from"))
        .agg(F.count("*").alias("players"))
    )
    return band_counts.withColumn(
        "share",
        F.col("players") / F.sum("players").over(Window.partitionBy("age_column")),
    )


def shooting_cube(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate scoring and shooting metrics over all eight grouping sets of team, season and game type.

    `rolled_up` is a bitmask that distinguishes a rolled-up dimension from a real null: 4 for team, 2 for season
    and 1 for game type. Lines are pre-aggregated to one row per player and cell, then repartitioned by player
    before being exploded into the eight grouping sets. Unlike `DataFrame.cube`, this counts distinct players
    without shuffling the exploded rows.
    """
    schedule = games.select(
        "game_id",
        F.col("seasonStartYear").alias("season"),
        F.col("isRegular").alias("is_regular"),
    )
    count_cols = ("PTS", "FGA", "FG3", "FG3A")
    pre_aggregated = (
        lookup_join(lines, schedule, "game_id")
        .groupBy(*CUBE_BITS, "player")
        .agg(
            F.count("*").alias("lines"),
            F.count("PTS").alias("games"),
            *(F.sum(name).alias(name) for name in count_cols)
        )
        .repartition(get_shuffle_partitions(lines.sparkSession), "player")
    )
    masked_dims = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in CUBE_BITS.items()
    }
    per_player = (
        pre_aggregated.withColumn(
            "rolled_up", F.explode(F.lit(list(range(2 ** len(CUBE_BITS)))))
        )
        .withColumns(masked_dims)
        .groupBy("rolled_up", *CUBE_BITS, "player")
        .agg(*(F.sum(name).alias(name) for name in ("lines", "games", *count_cols)))
    )
    return per_player.groupBy("rolled_up", *CUBE_BITS).agg(
        F.sum("lines").alias("line_count"),
        F.count("player").alias("players"),
        ratio_of_sums("PTS", "games").alias("avg_points"),
        ratio_of_sums("FG3", "FG3A").alias("three_accuracy"),
        ratio_of_sums("FG3A", "FGA").alias("three_share"),
    )

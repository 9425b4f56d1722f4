"""Graph analytics on the teammate network. A roster is the set of players who played in one game for one team."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hooplake.operators.graph import breadth_first_search
from hooplake.operators.groups import Groups
from hooplake.operators.joins import lookup_join
from hooplake.operators.skew import (
    Salting,
    memory_bounded_partition_count,
    find_skewed_keys,
    get_max_group_rows,
    get_shuffle_partitions,
)
from hooplake.operators.solver import diagonal, solve, with_ids
from hooplake.plans.boxscore import clean_boxscore
from hooplake.scratch import materialize

DAMPING = 0.85

_ROSTER_KEYS = ["game_id", "team"]


def _build_roster_entries(appearances: DataFrame) -> DataFrame:
    """Return one `spot` struct per roster and player, including the player's `earlier_teams` in the same game.

    The same pair of names can appear under several teams in one game. Counting the game only for their first
    shared team avoids a distinct count over every pair and game.
    """
    preceding_teams_window = (
        Window.partitionBy("game_id", "player")
        .orderBy("team")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    entries = appearances.distinct().withColumn(
        "teams", F.collect_list("team").over(preceding_teams_window)
    )
    earlier_teams = F.when(F.size("teams") > 0, F.col("teams")).alias("earlier_teams")
    return entries.select(
        *_ROSTER_KEYS, F.struct("player", earlier_teams).alias("spot")
    )


def _count_games_per_team(pairs: DataFrame, *partition_cols: str) -> DataFrame:
    """Count games per team for roster entries `a` and `b`. Pass the input's `partition_cols` to avoid a shuffle."""
    player_cols = [
        F.col("a.player").alias("player_a"),
        F.col("b.player").alias("player_b"),
    ]
    already_counted = F.coalesce(
        F.arrays_overlap("a.earlier_teams", "b.earlier_teams"), F.lit(False)
    )
    game_counts = pairs.groupBy("team", *partition_cols, *player_cols).agg(
        F.count_if(~already_counted).alias("games")
    )
    return game_counts.drop(*partition_cols)


def _count_pairs_by_array(entries: DataFrame, num_partitions: int) -> DataFrame:
    """Count pairs in small rosters by exploding arrays. Rosters sharing a prefix are colocated for local aggregation."""
    rosters = entries.groupBy(*_ROSTER_KEYS).agg(
        F.sort_array(F.collect_list("spot")).alias("roster")
    )
    partition_id = F.pmod(
        F.hash("team", F.slice("roster", 1, 2)["player"]), F.lit(num_partitions)
    )
    partitioned = rosters.withColumn("task", partition_id).repartitionById(
        num_partitions, "task"
    )
    remaining_entries = F.slice("roster", F.col("index") + 2, F.size("roster"))
    exploded = partitioned.select("*", F.posexplode("roster").alias("index", "a"))
    return _count_games_per_team(
        exploded.select("task", "team", "a", F.explode(remaining_entries).alias("b")),
        "task",
    )


def _count_pairs_by_join(entries: DataFrame, skew_threshold: int) -> DataFrame:
    """Count pairs in rosters of any size with a self-join. Large rosters are salted because pairs grow quadratically."""
    salting = Salting(entries, _ROSTER_KEYS, skew_threshold)
    left, right = (
        df.withColumnRenamed("spot", name).repartition(
            get_shuffle_partitions(entries.sparkSession), *salting.on
        )
        for name, df in [
            ("a", salting.scatter(entries, "spot")),
            ("b", salting.replicate(entries)),
        ]
    )
    return _count_games_per_team(
        left.join(right.hint("merge"), salting.on).where("a.player < b.player")
    )


def teammate_pairs(boxscore: DataFrame) -> DataFrame:
    """Return every pair of players who shared a roster, with their shared game and team counts.

    The output requires generating every pair, but pairs are pre-aggregated in the task that generates them,
    so only the counts are shuffled.
    """
    return _count_teammate_pairs(boxscore, F.count_distinct("team").alias("teams"))


def _count_teammate_pairs(boxscore: DataFrame, team_agg: Column) -> DataFrame:
    """Return each teammate pair with its `games` count and `team_agg` evaluated over its shared teams."""
    spark = boxscore.sparkSession
    skew_threshold = math.isqrt(get_max_group_rows(spark))
    appearances = (
        clean_boxscore(boxscore, counts=()).select(*_ROSTER_KEYS, "player").dropna()
    )
    num_partitions = memory_bounded_partition_count(appearances)
    skewed_keys = find_skewed_keys(appearances, ["game_id"], skew_threshold)
    games = Groups.split(appearances, ["game_id"], skewed_keys, num_partitions)
    pairs = games.transform(_build_roster_entries).transform(
        lambda entries: _count_pairs_by_array(entries, num_partitions),
        if_crowded=lambda entries: _count_pairs_by_join(entries, skew_threshold),
    )
    num_pair_partitions = (
        num_partitions
        if skewed_keys is None
        else max(num_partitions, get_shuffle_partitions(spark))
    )
    partitioned_pairs = pairs.rows().repartition(
        num_pair_partitions, "player_a", "player_b"
    )
    return partitioned_pairs.groupBy("player_a", "player_b").agg(
        F.sum("games").alias("games"), team_agg
    )


def compute_teammate_separation(boxscore: DataFrame) -> DataFrame:
    """Compute each player's shortest-path distance from the all-time top scorer, and their predecessor on that path."""
    stat_lines = materialize(
        clean_boxscore(boxscore, ["PTS"])
        .select(*_ROSTER_KEYS, "player", "PTS")
        .dropna(subset="player")
    )
    players = stat_lines.groupBy("player").agg(
        F.zeroifnull(F.sum("PTS")).alias("points")
    )
    top_scorer = (
        players.orderBy(F.desc("points"), "player")
        .limit(1)
        .select(F.col("player").alias("member"))
    )
    memberships = stat_lines.dropna(subset="team").select(
        F.struct(*_ROSTER_KEYS).alias("group"), F.col("player").alias("member")
    )
    distances = breadth_first_search(memberships, top_scorer).withColumnRenamed(
        "member", "player"
    )
    source = distances.where("hops = 0").select("player").scalar()
    return players.join(distances, "player", "left").select(
        "player", source.alias("source"), "hops", "via"
    )


def compute_teammate_centrality(
    boxscore: DataFrame, relative_error: float = 1e-8
) -> DataFrame:
    """Compute PageRank on the teammate graph, with edges weighted by shared games and scores scaled to a mean of 1.

    With y = centrality / shared_games, the PageRank equations become the symmetric system
    (diag(shared_games) - DAMPING * weights) y = 1 - DAMPING. The matrix has a nonnegative inverse, so the maximum
    absolute residual divided by 1 - DAMPING bounds every player's relative error.
    """
    pairs = materialize(
        _count_teammate_pairs(boxscore, F.min(F.hash("team")).alias("block"))
    )
    endpoints = pairs.select(
        F.explode(F.array("player_a", "player_b")).alias("player"), "games"
    )
    degrees = endpoints.groupBy("player").agg(
        F.count("*").alias("teammates"), F.sum("games").alias("shared_games")
    )
    players = with_ids(degrees)
    for name_col, id_col in [("player_a", "source"), ("player_b", "target")]:
        pairs = lookup_join(
            pairs,
            players.select("player", "id").toDF(name_col, id_col).hint("shuffle_hash"),
            name_col,
        )
    directed_edges = materialize(
        pairs.select(
            "source", "target", (-DAMPING * F.col("games")).alias("weight"), "block"
        )
    )
    symmetric_edges = directed_edges.unionByName(
        directed_edges.toDF("target", "source", "weight", "block")
    )

    shared_games = F.col("shared_games")
    solution = solve(
        players.withColumns({"rhs": F.lit(1 - DAMPING), "scale": shared_games}),
        [
            symmetric_edges.unionByName(
                diagonal(players, shared_games), allowMissingColumns=True
            )
        ],
        error_bound=lambda residual: F.max(F.abs(residual)) / (1 - DAMPING),
        tolerance=relative_error,
    )
    centrality = (F.col("solution") * shared_games).alias("centrality")
    return players.join(solution, "id").select(
        "player", "teammates", "shared_games", centrality
    )

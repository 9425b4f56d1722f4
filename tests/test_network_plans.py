"""Tests for the partitioning of teammate network computations."""

from pyspark.sql import functions as F

from hooplake.analytics import network
from hooplake.operators import skew
from tests.support import assert_rows, make_raw_df


def _create_two_team_boxscore(spark, team_size: int):
    roster = [
        (team, f"{team} {i}") for team in ("Owls", "Elks") for i in range(team_size)
    ]
    return make_raw_df(
        spark,
        "boxscore",
        *({"teamName": team, "playerName": name} for team, name in roster),
    )


def test_team_edges_are_multiplied_as_one_block(spark, monkeypatch):
    original_solve = network.solve
    captured_factors = []

    def spy_solve(unknowns, factors, **options):
        captured_factors.extend(factors)
        return original_solve(unknowns, factors, **options)

    monkeypatch.setattr(network, "solve", spy_solve)
    assert_rows(
        network.compute_teammate_centrality(_create_two_team_boxscore(spark, 3)).drop(
            "player"
        ),
        [(2, 2, 1.0)] * 6,
    )
    assert_rows(
        captured_factors[0]
        .where("source != target")
        .groupBy("block")
        .count()
        .drop("block"),
        [(6,), (6,)],
    )


def test_teammate_pairs_parallelism_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "IN_MEMORY_ROWS", 20)
    pairs = (
        network.teammate_pairs(_create_two_team_boxscore(spark, 30))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(pairs) == 30 * 29 and len({pair.task for pair in pairs}) >= 3

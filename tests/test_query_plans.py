"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql import functions as F

from hooplake.catalog import QUERIES
from hooplake.operators import joins, sampling
from hooplake.operators.joins import build_key_range_filter, lookup_join
from hooplake.operators.skew import MAX_GROUP_ROWS_SETTING
from hooplake.plans.games import get_dated_lines
from hooplake.sources.lake import read_tables
from tests.support import get_physical_plan, sample_lake_path, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def _get_query_plan(spark, name: str) -> str:
    return get_physical_plan(QUERIES[name](spark, sample_lake_path("sf0.001")))


def test_predicate_pushdown_and_column_pruning(spark):
    plan = _get_query_plan(spark, "avg_points_per_game")
    assert "ReadSchema: struct<playerName:string,MP:string,PTS:string>" in plan
    assert "PushedFilters: [IsNotNull(MP), Not(In(MP" in plan
    assert "PushedFilters: [IsNotNull(birthDate)" in _get_query_plan(
        spark, "player_careers"
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_boxscore", 0),
        ("player_boxstats", 1),
        ("three_point_accuracy", 1),
        ("current_lines", 1),
        ("play_events", 1),
        ("player_game_log", 1),
        ("player_rolling_form", 1),
        ("scoring_streaks", 1),
        ("player_team_stints", 1),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs(spark, name, shuffles):
    plan = _get_query_plan(spark, name)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert "Python" not in plan


def test_skewed_key_does_not_rescan_boxscore(spark):
    with settings(spark, {MAX_GROUP_ROWS_SETTING: 1}):
        lines = get_dated_lines(
            *read_tables(spark, sample_lake_path("sf0.001"), "boxscore", "games")
        )
    assert (
        lines.crowded is not None
        and get_physical_plan(lines.rows()).count("boxscore.parquet") <= 1
    )


def test_lines_are_partially_deduplicated_before_shuffle(spark):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        _get_query_plan(spark, "current_lines"),
    )


def test_unbounded_tables_are_not_force_broadcast(spark):
    with settings(spark, NO_BROADCAST_CONF):
        for name in (
            "player_boxstats",
            "player_season_lines",
            "score_reconciliation",
            "coach_records",
        ):
            assert "Broadcast" not in _get_query_plan(spark, name)


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    facts = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS value"
    )
    dimension = spark.range(10_000).groupBy(F.expr("id div 2 AS key")).count()
    small_partition_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.shuffle.partitions": 64,
    }
    with settings(spark, NO_BROADCAST_CONF | small_partition_conf):
        totals = (
            lookup_join(facts, dimension, "key")
            .groupBy("key")
            .agg(F.max("value"), F.sum("count"))
        )
        assert len(totals.collect()) == 5000
        assert "skew=true" in get_physical_plan(totals)


def test_team_filter_prunes_partitions(spark):
    df = QUERIES["player_boxstats_load"](spark, sample_lake_path("sf0.001"))
    plan = get_physical_plan(df.where("team = 'Owls' AND PTS >= 40"))
    assert re.search(r"PartitionFilters: \[[^\]]*Owls", plan)
    assert "GreaterThanOrEqual(PTS,40)" in plan


def test_sample_selection_shuffles_hashes_instead_of_rows(spark, monkeypatch):
    original_materialize = sampling.materialize
    plans = []
    monkeypatch.setattr(
        sampling,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    sample = sampling.sample_per_group(
        QUERIES["clean_boxscore"](spark, sample_lake_path("sf0.001")), "team", 5, seed=1
    )
    assert not re.search("Exchange .*player", "".join(plans))
    assert re.search(
        "Exchange [^\n]*player.*BroadcastHashJoin", get_physical_plan(sample), re.DOTALL
    )


@pytest.mark.parametrize("max_spans", [30_000, 20])
def test_outlier_key_does_not_widen_range_filter(spark, monkeypatch, max_spans):
    monkeypatch.setattr(joins, "_MAX_SPANS", max_spans)
    batch = spark.range(90_000, 91_000).union(
        spark.sql("VALUES (7), (NULL), (-9223372036854775808)")
    )
    range_filter = build_key_range_filter(batch, "id")
    assert (
        batch.where(range_filter).count() == 1002
        and spark.range(100_000).where(range_filter).count() == 1001
    )
    assert batch.where(build_key_range_filter(batch.limit(0), "id")).isEmpty()

"""Tests that compare the operators with plain Python reference implementations on synthetic data."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from hooplake.operators import sequences, similarity
from hooplake.operators.graph import connected_components, breadth_first_search
from hooplake.operators.groups import Groups
from hooplake.operators.joins import lookup_join
from hooplake.operators.neighbors import nearest_neighbors
from hooplake.operators.sampling import sample_per_group
from hooplake.operators.similarity import edit_distance_join
from hooplake.operators.skew import MAX_GROUP_ROWS_SETTING, Salting
from hooplake.scratch import materialize
from tests.support import assert_rows, make_df, settings, tuples

GROUP_SIZES = {"huge": 300, None: 90, "small": 7, "single": 1}


@pytest.fixture(params=[10**6, 20], ids=["ordinary", "crowded"])
def group_limit(request, spark):
    with settings(spark, {MAX_GROUP_ROWS_SETTING: request.param}):
        yield request.param


def _generate_group_sequences() -> dict[str | None, list[int | None]]:
    """Return a sequence per group. Each starts with nulls, and the longest has a null run spanning whole slices."""
    choice = random.Random(1).choice
    return {
        key: [
            None if i < 2 or 100 < i < 220 else choice([None, *range(-9, 10)])
            for i in range(size)
        ]
        for key, size in GROUP_SIZES.items()
    }


def _create_sequence_df(spark):
    rows = [
        (key, i, value)
        for key, values in _generate_group_sequences().items()
        for i, value in enumerate(values, start=1)
    ]
    return make_df(spark, rows, "key STRING, at BIGINT, value INT").repartition(5)


def _known(values) -> list[int]:
    return [value for value in values if value is not None]


def _sum_non_null(values) -> int | None:
    return sum(_known(values)) if _known(values) else None


def test_running_aggregates(spark, group_limit):
    value = F.col("value")
    first_step = {
        "total": sequences.running_sum(value),
        "high": sequences.preceding_max(value),
        "last": sequences.previous_non_null(value),
    }
    second_step = {"rises": sequences.running_count(value > F.col("last"))}
    groups = Groups.of(_create_sequence_df(spark), ["key"])
    result = sequences.with_running_aggregates(
        groups, ["key"], ["at"], first_step, second_step
    )

    expected = []
    for key, values in _generate_group_sequences().items():
        for i, current in enumerate(values):
            preceding = _known(values[:i])
            increases = sum(
                right > left for left, right in pairwise(_known([*preceding, current]))
            )
            previous = preceding[-1] if preceding else None
            expected.append(
                (
                    key,
                    i + 1,
                    current,
                    _sum_non_null([*preceding, current]),
                    max(preceding, default=None),
                    previous,
                    increases,
                )
            )
    assert (groups.crowded is not None) == (group_limit < max(GROUP_SIZES.values()))
    assert_rows(result.rows(), expected)


def test_skewed_sequence_is_spread_across_partitions(spark):
    df = spark.range(24_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    with settings(spark, {MAX_GROUP_ROWS_SETTING: 100}):
        result = sequences.with_running_aggregates(
            Groups.of(df, ["key"]),
            ["key"],
            ["id"],
            {"number": sequences.running_count()},
        )
    partition_sizes = Counter(
        partition
        for partition, _ in result.crowded.select(
            F.spark_partition_id(), "number"
        ).collect()
    )
    assert partition_sizes.total() == 8000
    assert max(partition_sizes.values()) < 2000


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_rolling_aggregates(spark, block_rows):
    result = sequences.with_rolling_aggregates(
        _create_sequence_df(spark),
        ["key"],
        "at",
        4,
        {"recent": F.sum("value")},
        block_rows,
    )
    expected = [
        (key, i, value, _sum_non_null(values[max(i - 4, 0) : i]))
        for key, values in _generate_group_sequences().items()
        for i, value in enumerate(values, start=1)
    ]
    assert_rows(result, expected)


def test_preceding_totals(spark, group_limit):
    rows = [
        (key, date(2021, 1, 1) + timedelta(i**2 % 41), value)
        for key, values in _generate_group_sequences().items()
        for i, value in enumerate(values)
    ]
    totals = {
        "ever": sequences.PrecedingTotal("value"),
        "lately": sequences.PrecedingTotal("value", days=3),
    }
    groups = Groups.of(make_df(spark, rows, "key STRING, day DATE, value INT"), ["key"])

    def sum_preceding(key, day, lookback_days):
        return sum(
            row[2] or 0
            for row in rows
            if row[0] == key and 0 < (day - row[1]).days <= lookback_days
        )

    expected = [
        (key, day, value, sum_preceding(key, day, 99), sum_preceding(key, day, 3))
        for key, day, value in rows
    ]
    assert_rows(
        sequences.with_preceding_totals(groups, ["key"], "day", totals).rows(), expected
    )


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    facts = make_df(spark, [("a",), (None,), ("",)], "key STRING")
    dimension = make_df(spark, [("a", 1), (None, 2)], "key STRING, value INT")
    assert_rows(
        lookup_join(facts, dimension, "key"), [("a", 1), (None, None), ("", None)]
    )
    assert_rows(
        lookup_join(facts, dimension, "key", match_nulls=True),
        [("a", 1), (None, 2), ("", None)],
    )
    assert_rows(lookup_join(facts, dimension, "key", "anti"), [(None,), ("",)])


def test_salted_join_emits_each_pair_once(spark):
    rows = [
        (key, number)
        for key, size in {"huge": 30, "small": 2}.items()
        for number in range(size)
    ]
    members = make_df(spark, rows, "key STRING, number INT")
    salting = Salting(members, ["key"], limit=5)
    pairs = salting.scatter(members, "number").join(
        salting.replicate(members.toDF("key", "other")), salting.on
    )
    assert pairs.select(*salting.on).distinct().count() > 4
    assert_rows(
        pairs.drop("_salt"),
        [
            (*left, right[1])
            for left, right in product(rows, rows)
            if left[0] == right[0]
        ],
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
        (chain[1], chain[0]),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in [*range(1001, 1200), 2000]
    ]
    assert_rows(connected_components(make_df(spark, edges, "a INT, b INT")), expected)


def test_breadth_first_search_over_chained_groups(spark):
    memberships = [
        (group, member) for group in range(10) for member in (group, group + 1)
    ] + [(3, 50), (77, 99)]
    start_nodes = make_df(spark, [(0,)], "member INT")
    result = breadth_first_search(
        make_df(spark, memberships * 2, "`group` INT, member INT"), start_nodes
    )
    expected = [
        (0, None, 0),
        (50, 3, 4),
        *((member, member - 1, member) for member in range(1, 11)),
    ]
    assert_rows(result, expected)


def _edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_bucket", [similarity.MAX_BUCKET, 3])
def test_edit_distance_join_finds_all_pairs_within_two_edits(
    spark, monkeypatch, max_bucket
):
    monkeypatch.setattr(similarity, "MAX_BUCKET", max_bucket)
    rng = random.Random(1)

    def mutate(text: str) -> str:
        pos = rng.randint(0, len(text))
        return (
            text[:pos] + rng.choice(["", "a", "🏀"]) + text[pos + rng.randint(0, 1) :]
        )

    known_names = {
        "".join(rng.choices("abé🏀", k=length))
        for length in [*range(20), 33, 70]
        for _ in range(3)
    }
    known_names |= {
        "a long shared first name " + "".join(rng.choices("abc", k=5))
        for _ in range(25)
    }
    query_names = {
        text
        for name in sorted(known_names)
        for text in (mutate(mutate(name)), mutate(mutate(mutate(name))))
    }
    dfs = [
        make_df(spark, zip(texts), f"{name} STRING")
        for name, texts in [("wanted", query_names), ("known", known_names)]
    ]
    distances = [
        (left, right, _edit_distance(left, right))
        for left, right in product(query_names, known_names)
    ]
    assert_rows(
        edit_distance_join(dfs[0], "wanted", dfs[1], "known"),
        [row for row in distances if row[2] <= 2],
    )


def test_nearest_neighbors_has_high_recall_on_large_input(spark):
    points = np.random.default_rng(1).normal(size=(30_000, 6))
    points[:10_000] = points[0]
    df = materialize(
        make_df(
            spark, enumerate(points.tolist()), "id INT, point ARRAY<DOUBLE>"
        ).repartition(4)
    )
    result = nearest_neighbors(df, "id", "point", 5).toPandas()
    assert result.groupby("id").neighbor.nunique().tolist() == [5] * len(points)
    assert (result.id != result.neighbor).all()
    for query_ids in (range(0, 10_000, 500), range(10_000, 30_000, 100)):
        kth_distances = {
            i: np.partition(np.linalg.norm(points - points[i], axis=1), 5)[5]
            for i in query_ids
        }
        neighbors = result[result.id.isin(query_ids)]
        assert (
            neighbors.distance <= neighbors.id.map(kth_distances) + 1e-9
        ).mean() >= 0.95


def test_sample_depends_only_on_data_and_seed(spark):
    df = spark.range(5000).selectExpr("nullif(id % 2, 0) AS key", "id")
    sample = tuples(sample_per_group(df, "key", 50, seed=1))
    assert Counter((key, weight) for key, _, weight in sample) == {
        (None, 50.0): 50,
        (1, 50.0): 50,
    }
    assert tuples(sample_per_group(df.repartition(7), "key", 50, seed=1)) == sample
    assert tuples(sample_per_group(df, "key", 50, seed=2)) != sample


def test_sampling_threshold_is_widened_for_undersampled_groups(spark, monkeypatch):
    df = spark.range(5000).selectExpr("id % 2 AS key", "greatest(id, 1500) AS value")
    sample = tuples(sample_per_group(df, "key", 50, seed=1))
    monkeypatch.setattr("hooplake.operators.sampling.FIRST_CUT", 0.1)
    assert tuples(sample_per_group(df, "key", 50, seed=1)) == sample


def test_sampling_is_uniform_with_duplicate_rows(spark):
    df = spark.range(60_000).selectExpr(
        "id div 600 AS key", "if(id % 3 = 0, -1, id) AS value"
    )
    sample = sample_per_group(df, "key", 60, seed=1).toPandas()
    assert len(sample) == 6000
    assert (sample.value == -1).mean() == pytest.approx(1 / 3, abs=0.025)

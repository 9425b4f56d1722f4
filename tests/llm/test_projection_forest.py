import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from hooplake.llm import projection_forest
from hooplake.llm.projection_forest import nearest_neighbors
from hooplake.llm.projection_trees import ProjectionForest
from hooplake.llm.queries import embedding_neighbors
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, make_df, sample_lake_path

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def validate_and_compute_recall(
    neighbors: list, vectors: dict[int, np.ndarray], query_ids: list[int]
) -> float:
    """Validate ranks and distances, then return recall@10 against a brute-force search."""
    by_query, hits = defaultdict(list), 0
    for row in sorted(neighbors, key=lambda row: (row.score, row.vec_id)):
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), rel=1e-12
        )
        by_query[row.query_id].append(row)
    assert sorted(by_query) == sorted(query_ids)
    for query_id, rows in by_query.items():
        assert [row.rank for row in rows] == list(range(1, 11))
        exact_neighbors = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        hits += len(
            {row.vec_id for row in rows}
            & {vec_id for _, vec_id in exact_neighbors[:10]}
        )
    return hits / len(neighbors)


def test_recall_on_sample_embeddings(spark):
    table = pq.read_table(f"{sample_lake_path('sf0.1')}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    neighbors = embedding_neighbors(spark, sample_lake_path("sf0.1")).collect()
    assert (
        validate_and_compute_recall(
            neighbors, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
        >= 0.9
    )


@pytest.mark.parametrize("max_components", [1 << 20, 500])
def test_recall_with_large_shards_and_with_many_blocks(
    spark, monkeypatch, max_components
):
    monkeypatch.setattr(projection_forest, "MAX_COMPONENTS", max_components)
    monkeypatch.setattr(projection_forest, "MIN_REGIONS", 2)
    vectors = dict(
        enumerate(
            np.random.default_rng(1).normal(size=(5000, 16)).astype(np.float32).tolist()
        )
    )
    vectors_df = make_df(spark, vectors.items(), VECTORS_SCHEMA)
    neighbors = nearest_neighbors(
        vectors_df, vectors_df.where("vec_id % 100 = 0")
    ).collect()
    assert (
        validate_and_compute_recall(neighbors, vectors, list(range(0, 5000, 100)))
        >= 0.9
    )


def test_query_probes_few_regions_for_low_rank_data(spark, monkeypatch):
    monkeypatch.setattr(projection_forest, "MIN_REGIONS", 64)
    original_search = projection_forest._search_shard
    probe_count = spark.sparkContext.accumulator(0)

    def search_and_count_probes(shard, block, *options):
        probe_count.add(block.num_rows)
        return original_search(shard, block, *options)

    monkeypatch.setattr(projection_forest, "_search_shard", search_and_count_probes)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(6400, 3)) @ rng.normal(size=(3, 16))
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    vectors_df = make_df(spark, vectors.items(), VECTORS_SCHEMA)
    neighbors = nearest_neighbors(
        vectors_df, vectors_df.where("vec_id % 16 = 0")
    ).collect()
    assert (
        validate_and_compute_recall(neighbors, vectors, list(range(0, 6400, 16))) >= 0.9
    )
    assert 400 <= probe_count.value <= 400 * 8


def test_query_probes_more_regions_until_k_neighbors_are_found(spark):
    vectors_df = make_df(
        spark, [(vec_id, [vec_id + 1.0, 1.0]) for vec_id in range(200)], VECTORS_SCHEMA
    )
    assert (
        nearest_neighbors(
            vectors_df, vectors_df.where("vec_id = 0"), k=150, recall=0.01
        ).count()
        == 150
    )


def test_finds_neighbors_for_vectors_with_rare_dimensionality(spark):
    vectors_df = make_df(
        spark,
        [(vec_id, [vec_id + 1.0]) for vec_id in range(99)]
        + [(100, [1.0, 0.0]), (101, [4.0, 4.0])],
        VECTORS_SCHEMA,
    )
    assert_rows(
        nearest_neighbors(vectors_df, vectors_df.where("vec_id % 100 = 0"), k=1),
        [(0, 1, 1, 1.0), (100, 1, 101, 5.0)],
    )


def test_assigned_leaf_matches_first_probed_leaf():
    rng = np.random.default_rng(4)
    tree = ProjectionForest(rng.normal(size=(500, 5)), 1, 10, rng)
    points = rng.normal(size=(200, 5))
    assert tree.first_leaves(points).tolist() == [
        next(tree.leaves(point)) for point in points
    ]


def test_forest_selects_small_fraction_of_points_as_candidates():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(20_000, 12))
    forest = ProjectionForest(points, 16, 24, rng)
    num_leaves = forest.leaves_for_recall(points[:40], 10, 0.95)
    assert len(forest.candidates(points[99], num_leaves)) < 2000


def test_breaks_ties_between_duplicate_vectors_by_id(spark):
    vectors_df = make_df(
        spark,
        [(vec_id, [1.0, 2.0]) for vec_id in range(900)] + [(-1, [1.0, 3.0])],
        VECTORS_SCHEMA,
    )
    neighbors = nearest_neighbors(
        vectors_df, vectors_df.where("vec_id IN (1, -1)"), k=2
    )
    assert_rows(
        neighbors, [(1, 1, 0, 0.0), (1, 2, 2, 0.0), (-1, 1, 0, 1.0), (-1, 2, 1, 1.0)]
    )


@pytest.mark.parametrize("repeats", [2, 500])
def test_duplicate_rows_do_not_displace_other_neighbors(spark, repeats):
    vectors_df = make_df(
        spark, [(1, [1.0])] * repeats + [(2, [1.0]), (3, [3.0])], VECTORS_SCHEMA
    )
    assert_rows(
        nearest_neighbors(vectors_df, vectors_df.where("vec_id = 3"), k=2),
        [(3, 1, 1, 2.0), (3, 2, 2, 2.0)],
    )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_vector_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [4.0, 4.0]),
        (21, [7.0, 8.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(
            spark, [*enumerate(invalid_vectors), *valid_vector_rows], VECTORS_SCHEMA
        )
    )
    assert_rows(
        nearest_neighbors(vectors_df, vectors_df), [(20, 1, 21, 5.0), (21, 1, 20, 5.0)]
    )


def test_empty_input_returns_no_neighbors(spark):
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    single_row_df = make_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert (
        nearest_neighbors(empty_df, single_row_df).count()
        == nearest_neighbors(single_row_df, empty_df).count()
        == 0
    )

"""Approximate nearest neighbour search using a random projection forest (Dasgupta and Freund, 2008).

A shared routing tree, built from a bounded sample, partitions the vector space into roughly task-sized regions. Each
vector is assigned to one region, where a local forest indexes all of the region's rows. Queries traverse the routing
tree best-first and are sent only to their top-ranked regions. Within a region, one priority queue searches all trees,
and the candidates are reranked by exact distance. A top-k window merges the per-region results.

If a region is too large for one task, its vectors are hash-partitioned into shards and its queries into blocks, and
every block is searched against every shard.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hooplake.errors import InvalidArgument
from hooplake.llm.arrays import Lists, find_run_offsets
from hooplake.llm.projection_trees import (
    ProjectionForest,
    compute_distances,
    compute_search_budget,
)
from hooplake.llm.sparse_join import might_contain
from hooplake.llm.staging import stored_result
from hooplake.llm.tasks import WorkerCachedObject
from hooplake.operators.joins import lookup_join
from hooplake.scratch import materialize

# Maximum number of vector components per shard, query block or sample (32 MB each).
MAX_COMPONENTS = 4_000_000
MIN_REGIONS = 8
_LEAF_POINTS = 24
_SAMPLE_PER_REGION = 256
_ROUTING_CALIBRATION_QUERIES = 256
_SHARD_CALIBRATION_QUERIES = 48
# The routing tree only covers the most common vector length. Every other length gets a single region.
_UNROUTED_REGION = -1

_NEIGHBORS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )


def _rerank(
    distances: np.ndarray, ids: Lists, query_id: int, k: int
) -> list[tuple[float, int]]:
    """Return the `k` nearest (distance, id) pairs, excluding `query_id`. Each candidate's `ids` must be sorted."""
    distance_by_id, max_distance = {}, 0.0
    for point_idx in np.argsort(distances):
        if len(distance_by_id) >= k and distances[point_idx] > max_distance:
            break
        max_distance = float(distances[point_idx])
        for vec_id in ids.at(point_idx)[: k + 1].tolist():
            if vec_id != query_id:
                distance_by_id.setdefault(vec_id, max_distance)
    return sorted((distance, vec_id) for vec_id, distance in distance_by_id.items())[:k]


def _search_shard(
    vectors: pa.Table, queries: pa.Table, k: int, trees: int, recall: float, seed: int
) -> pa.Table:
    if vectors.num_rows == 0 or queries.num_rows == 0:
        return _NEIGHBORS_SCHEMA.empty_table()
    rng = np.random.default_rng(seed)
    points, point_indices = np.unique(
        _to_matrix(vectors["vector"]), axis=0, return_inverse=True
    )
    point_indices, vec_ids = np.unique(
        np.stack([point_indices, vectors["id"].to_numpy()]), axis=1
    )
    ids = Lists(vec_ids, find_run_offsets(point_indices))
    forest = ProjectionForest(points, trees, max(_LEAF_POINTS, k + 1), rng)

    query_matrix = _to_matrix(queries["vector"])
    num_leaves = forest.leaves_for_recall(
        rng.permutation(np.unique(query_matrix, axis=0))[:_SHARD_CALIBRATION_QUERIES],
        k,
        recall,
    )
    results = []
    for query_id, query in zip(queries["id"].to_pylist(), query_matrix):
        candidates = forest.candidates(query, num_leaves)
        neighbors = _rerank(
            compute_distances(points[candidates], query),
            ids.take(candidates),
            query_id,
            k,
        )
        results += [(query_id, vec_id, distance) for distance, vec_id in neighbors]
    return (
        pa.table(list(map(list, zip(*results))), schema=_NEIGHBORS_SCHEMA)
        if results
        else _NEIGHBORS_SCHEMA.empty_table()
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `id`, `vector` and `length` for rows with a non-null id and a finite, non-zero embedding."""
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    valid_df = df.where(is_valid).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    return valid_df.withColumn("length", F.size("vector"))


def _take_top_n_per_group(
    df: DataFrame, group: str, order: list[str], count: int
) -> DataFrame:
    """Return the top `count` rows per group with their `rank`. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= count)


def _cap_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the `k + 1` smallest ids per distinct vector. Duplicates tie on distance, so the top k is unaffected.

    Only vectors that may exceed this cap are shuffled.
    """
    vectors = vectors.withColumn("content", F.xxhash64("vector"))
    may_exceed_cap = might_contain(
        materialize(vectors.groupBy("content").count().where(F.col("count") > k + 1)),
        "content",
    )
    capped_df = _take_top_n_per_group(
        vectors.where(may_exceed_cap).distinct(), "vector", ["id"], k + 1
    ).drop("rank")
    return vectors.where(~may_exceed_cap).unionByName(capped_df).drop("content")


def _sample(df: DataFrame, size: int, seed: int) -> pa.Table:
    """Return a deterministic sample of at most `size` rows. Prefiltering by hash keeps the final sort small."""
    row_hash = F.xxhash64(F.lit(seed), "id", "vector")
    row_count, min_hash = df.agg(F.count("*"), F.min(row_hash)).first()
    # Filter on the remainder of an existing hash so that at least one row matches.
    modulus = max(row_count // (2 * size), 1)
    return (
        df.where(F.pmod(row_hash, F.lit(modulus)) == min_hash % modulus)
        .orderBy(row_hash)
        .limit(size)
        .toArrow()
    )


def _find_exact_neighbors(
    vectors: DataFrame, calibration_queries: pa.Table, k: int
) -> list[tuple[int, int]]:
    """Return (query index, region) for each calibration query's `k` nearest neighbours, found by brute force."""
    cached_queries = WorkerCachedObject(
        vectors.sparkSession,
        lambda: (
            calibration_queries["id"].to_numpy(),
            _to_matrix(calibration_queries["vector"]),
        ),
    )

    def search_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        (query_ids, query_matrix), points = cached_queries.value, _to_matrix(
            batch["vector"]
        )
        # Squared distance minus the query's squared norm, which is constant across its candidates.
        scores = np.square(points).sum(axis=1) - 2 * query_matrix @ points.T
        scores[query_ids[:, None] == batch["id"].to_numpy()] = np.inf
        top_k = np.argpartition(scores, min(k, len(points)) - 1)[:, :k]
        query_idx = np.repeat(np.arange(len(query_matrix)), top_k.shape[1])
        point_idx = top_k.ravel()
        return pa.record_batch(
            {
                "trial": query_idx,
                "far": scores[query_idx, point_idx],
                "region": batch["region"].take(point_idx),
            }
        )

    candidates_df = vectors.mapInArrow(
        lambda batches: map(search_batch, batches), "trial long, far double, region int"
    )
    return (
        _take_top_n_per_group(candidates_df, "trial", ["far", "region"], k)
        .select("trial", "region")
        .collect()
    )


def _route(
    routing_tree: ProjectionForest,
    query: np.ndarray,
    min_probes: int,
    large_regions: set[int],
) -> Iterator[int]:
    """Yield the top `min_probes` regions, then continue until at least one is large enough for a full result."""
    has_large_region = False
    for num_probed, region in enumerate(routing_tree.leaves(query), 1):
        yield region
        has_large_region |= region in large_regions
        if has_large_region and num_probed >= min_probes:
            return


def _route_to_regions(
    vectors: DataFrame,
    queries: DataFrame,
    length: int,
    k: int,
    recall: float,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign each vector a `region` and explode queries to one row per probed `region`, for a single `length`."""
    spark = vectors.sparkSession
    max_vectors = max(MAX_COMPONENTS // length, 1)
    # Leave headroom: a leaf can hold up to twice the minimum size, and the sample only estimates that size.
    num_regions = max(-(-3 * vectors.count() // max_vectors), MIN_REGIONS)
    points = np.unique(
        _to_matrix(
            _sample(vectors, min(num_regions * _SAMPLE_PER_REGION, max_vectors), seed)[
                "vector"
            ]
        ),
        axis=0,
    )
    routing_tree = ProjectionForest(
        points,
        1,
        max(len(points) // num_regions, _LEAF_POINTS),
        np.random.default_rng(seed),
    )
    cached_tree = WorkerCachedObject(spark, lambda: routing_tree)

    @F.arrow_udf("int")
    def assign_region(batch: pa.Array) -> pa.Array:
        return pa.array(cached_tree.value.first_leaves(_to_matrix(batch)))

    vectors = materialize(vectors.withColumn("region", assign_region("vector")))
    # Safe to collect: there are fewer regions than sampled points.
    large_regions = {
        region
        for region, num_ids in vectors.groupBy("region")
        .agg(F.count_distinct("id"))
        .collect()
        if num_ids > k
    }
    calibration_queries = _sample(
        queries, min(_ROUTING_CALIBRATION_QUERIES, max_vectors), seed
    )
    probe_orders = [
        list(routing_tree.leaves(query))
        for query in _to_matrix(calibration_queries["vector"])
    ]
    required_probes = [
        probe_orders[query_idx].index(region) + 1
        for query_idx, region in _find_exact_neighbors(vectors, calibration_queries, k)
    ]
    min_probes = compute_search_budget(required_probes, recall)

    @F.arrow_udf("array<int>")
    def route_queries(batch: pa.Array) -> pa.Array:
        routes = [
            list(_route(cached_tree.value, query, min_probes, large_regions))
            for query in _to_matrix(batch)
        ]
        return pa.array(routes, pa.list_(pa.int32()))

    routed_queries_df = materialize(
        queries.withColumn("region", route_queries("vector"))
    )
    return vectors, routed_queries_df.withColumn("region", F.explode("region"))


def _assign_regions(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Apply `_route_to_regions` to rows of the most common length and assign the rest to `_UNROUTED_REGION`."""
    length = vectors.agg(F.mode("length", deterministic=True)).first()[0]
    has_common_length = F.col("length") == F.lit(length)
    vectors, queries = (
        df.withColumn("region", F.lit(_UNROUTED_REGION)) for df in (vectors, queries)
    )
    if queries.where(has_common_length).isEmpty():
        return vectors, queries
    routed_vectors_df, routed_queries_df = _route_to_regions(
        vectors.where(has_common_length),
        queries.where(has_common_length),
        length,
        k,
        recall,
        seed,
    )
    return routed_vectors_df.unionByName(
        vectors.where(~has_common_length)
    ), routed_queries_df.unionByName(queries.where(~has_common_length))


def _count_required_shards(df: DataFrame, output_col: str) -> DataFrame:
    return df.groupBy("length", "region").agg(
        F.ceil(F.sum("length") / MAX_COMPONENTS).alias(output_col)
    )


def _hash_to_shard(shard_count_col: str) -> Column:
    return F.pmod(F.xxhash64("id", "vector"), shard_count_col)


def _replicate_to_shards(shard_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(shard_count_col) - 1))


@stored_result
def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    trees: int = 24,
    recall: float = 0.96,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate `k` nearest `vectors` as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. The score is the exact Euclidean distance in double precision,
    with ties broken by the smaller id. The number of regions and leaves to probe is calibrated to the target `recall`
    by brute-force search on a sample of queries. The routing tree is built from at most `MAX_COMPONENTS` components.

    A query never matches its own id or a vector of a different length. Rows are dropped if the id is null or the
    vector is null, empty, all zeros or contains a null or non-finite value. An id with several vectors is returned
    once, with its minimum distance. A query with fewer than `k` candidates returns all of them, so empty input gives
    an empty result. Other columns are ignored.
    """
    if k < 1 or trees < 1 or not 0 < recall <= 1:
        raise InvalidArgument(
            "k and the trees must be positive, and the recall above 0 and at most 1"
        )
    vectors, queries = materialize(
        _cap_duplicate_vectors(_filter_valid_vectors(vectors), k)
    ), materialize(_filter_valid_vectors(queries).distinct())
    # Recall compounds over two steps: a neighbour can be missed during routing or within its region.
    recall_per_step = math.sqrt(recall)
    vectors, queries = _assign_regions(vectors, queries, k, recall_per_step, seed)

    region_keys = ["length", "region"]
    shard_counts_df = materialize(
        _count_required_shards(vectors, "shards").join(
            _count_required_shards(queries, "blocks"), region_keys
        )
    )
    vectors, queries = (
        lookup_join(df, shard_counts_df, region_keys, "inner")
        for df in (vectors, queries)
    )
    vector_shards = vectors.withColumn("shard", _hash_to_shard("shards")).withColumn(
        "block", _replicate_to_shards("blocks")
    )
    query_blocks = queries.withColumn("block", _hash_to_shard("blocks")).withColumn(
        "shard", _replicate_to_shards("shards")
    )
    cogroup_keys = [*region_keys, "shard", "block"]
    vector_shards, query_blocks = (
        df.select(*cogroup_keys, "id", "vector").groupBy(*cogroup_keys)
        for df in (vector_shards, query_blocks)
    )
    candidates_df = vector_shards.cogroup(query_blocks).applyInArrow(
        lambda shard, block: _search_shard(
            shard, block, k, trees, recall_per_step, seed
        ),
        "query_id long, vec_id long, score double",
    )
    min_scores_df = candidates_df.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    return _take_top_n_per_group(
        min_scores_df, "query_id", ["score", "vec_id"], k
    ).select("query_id", "rank", "vec_id", "score")

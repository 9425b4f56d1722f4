"""Approximate nearest neighbor search for low-dimensional, standardized points."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.operators.skew import compute_partition_count

Batches = Iterator[pa.RecordBatch]


def _make_z_order_mapper(num_curves: int, seed: int) -> Callable[[Batches], Batches]:
    """Return a mapper that emits each point's Z-order position on every curve, after a random rotation and shift."""

    def add_z_order_positions(batches: Batches) -> Batches:
        for batch in batches:
            points = batch["point"].flatten().to_numpy().reshape(batch.num_rows, -1)
            num_dims = points.shape[1]
            bits_per_dim = 62 // num_dims
            rng = np.random.default_rng(seed)
            for curve in range(num_curves):
                rotation, _ = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))
                normalized = (
                    1 + np.tanh((points @ rotation + rng.normal(size=num_dims)) / 4)
                ) / 2
                cells = (normalized * (2**bits_per_dim - 1)).astype(np.int64)
                position = np.zeros(len(points), dtype=np.int64)
                for bit in reversed(range(bits_per_dim)):
                    for axis in cells.T:
                        position = position << 1 | axis >> bit & 1
                curve_batch = batch.append_column(
                    "curve", pa.array(np.full(len(points), curve))
                )
                yield curve_batch.append_column("position", pa.array(position))

    return add_z_order_positions


def _make_neighbor_search(k: int, window_size: int) -> Callable[[Batches], Batches]:
    """Return a mapper that finds each point's `k` nearest among `window_size` or more points on either side of it."""

    def search_partition(batches: Batches) -> Batches:
        if not (batches := list(batches)):
            return
        partition = pa.Table.from_batches(batches).combine_chunks()
        keys = partition["key"].chunk(0)
        points = partition["point"].chunk(0).flatten().to_numpy().reshape(len(keys), -1)
        curve_ids = partition["curve"].to_numpy()
        for curve in np.unique(curve_ids):
            indices = np.flatnonzero(curve_ids == curve)
            for start in range(0, len(indices), window_size):
                queries, candidates = (
                    indices[start : start + window_size],
                    indices[max(start - window_size, 0) : start + 2 * window_size],
                )
                squared_distances = sum(
                    np.subtract.outer(axis[queries], axis[candidates]) ** 2
                    for axis in points.T
                )
                squared_distances[np.arange(len(queries)), queries - candidates[0]] = (
                    np.inf
                )
                num_neighbors = min(k, len(candidates) - 1)
                nearest = np.argpartition(squared_distances, num_neighbors, axis=1)[
                    :, :num_neighbors
                ]
                distances = np.sqrt(
                    np.take_along_axis(squared_distances, nearest, axis=1)
                ).ravel()
                columns = [
                    keys.take(queries.repeat(num_neighbors)),
                    keys.take(candidates[nearest].ravel()),
                    pa.array(distances),
                ]
                yield pa.record_batch(columns, names=["key", "neighbor", "distance"])

    return search_partition


def nearest_neighbors(
    points: DataFrame,
    key: str,
    point_col: str,
    k: int,
    num_curves: int = 8,
    window_size: int = 128,
    seed: int = 1,
) -> DataFrame:
    """Find each `key`'s approximate `k` nearest neighbors, as `place` (rank), `neighbor` and Euclidean `distance`.

    Points are sorted along several randomly rotated space-filling curves (Yao, Li and Kumar, 2010), and exact
    distances are computed only to the few hundred adjacent points on each curve. The cost is linear in the
    number of points, and range partitioning spreads dense clusters across tasks. Increasing `num_curves` or
    `window_size` improves recall. `points` is scanned three times, so it should be materialized.
    """
    key_type = points.schema[key].dataType.simpleString()
    num_partitions = compute_partition_count(
        points.sparkSession,
        points.count() * num_curves,
        min_rows=5_000,
        max_rows=1_000_000,
    )
    z_order_schema = (
        f"key {key_type}, point ARRAY<DOUBLE>, curve BIGINT, position BIGINT"
    )
    candidates = (
        points.select(F.col(key).alias("key"), F.col(point_col).alias("point"))
        .mapInArrow(_make_z_order_mapper(num_curves, seed), z_order_schema)
        .repartitionByRange(num_partitions, "curve", "position", "key")
        .sortWithinPartitions("curve", "position", "key")
        .mapInArrow(
            _make_neighbor_search(k, max(window_size, k)),
            f"key {key_type}, neighbor {key_type}, distance DOUBLE",
        )
    )
    # Each key has at most `num_curves * k` candidates, and a pair's distance is the same on every curve.
    top_k = F.slice(F.sort_array(F.collect_set(F.struct("distance", "neighbor"))), 1, k)
    return (
        candidates.groupBy("key")
        .agg(top_k.alias("best"))
        .select(F.col("key").alias(key), F.posexplode("best"))
        .select(key, (F.col("pos") + 1).alias("place"), "col.neighbor", "col.distance")
    )

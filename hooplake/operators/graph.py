"""Graph traversals as iterative joins, checkpointed each iteration to truncate lineage and survive executor loss."""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hooplake.operators.joins import lookup_join
from hooplake.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)


def _find_min_neighbors(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with the minimum node in its `component`.

    The minimum node itself is omitted. Uses the alternating large-star/small-star algorithm (Kiveris et al.,
    2014): the edge count never grows, a path of n nodes takes about log n iterations, and a node's neighbors
    are only ever aggregated to their minimum, so high-degree nodes add no extra cost.
    """
    high = F.col("high")
    low = F.col("low")
    min_neighbor = F.col("least")
    oriented_edges = edges.where("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    checkpointer = IterationCheckpointer(edges.sparkSession)
    with checkpointer.next():
        edges = materialize(oriented_edges)
    while True:
        large_star = lookup_join(
            edges, _find_min_neighbors(edges, "low"), "low"
        ).select(
            high,
            F.coalesce(min_neighbor, low).alias("low"),
            min_neighbor.isNotNull().alias("moved"),
        )
        small_star = (
            lookup_join(large_star, _find_min_neighbors(large_star, "high"), "high")
            .groupBy(
                F.when(low == min_neighbor, high).otherwise(low).alias("high"),
                min_neighbor.alias("low"),
            )
            .agg(F.bool_or(F.col("moved") | (low != min_neighbor)).alias("moved"))
        )
        with checkpointer.next():
            edges, metrics = materialize_with_metrics(
                small_star, moved=F.count_if("moved")
            )
        edges = edges.drop("moved")
        if metrics["moved"] == 0:
            return edges.select(high.alias("node"), low.alias("component"))


def breadth_first_search(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search from the `member`s in `sources`, treating members of a `group` as neighbors.

    Returns each reachable member with its distance (`hops`) and its minimum predecessor (`via`).
    The search traverses the bipartite member-group graph, so it never generates all pairs within a group.
    """
    spark = memberships.sparkSession
    folder = create_scratch_folder(spark)
    group_checkpointer = IterationCheckpointer(spark)
    membership_checkpointer = IterationCheckpointer(spark)
    level = sources.select(
        "member", F.lit(None).cast(sources.schema["member"].dataType).alias("via")
    )
    reader = spark.read.schema(level.schema)
    for hops in count():
        observation = Observation()
        level.observe(observation, F.count("*").alias("members")).write.parquet(
            f"{folder}/hops={hops}"
        )
        if observation.get["members"] == 0:
            return reader.parquet(folder)
        if hops >= 4 and hops.bit_count() == 1:
            # Most of the graph has been visited by this depth. Prune it to keep iterations cheap on long paths.
            visited = reader.parquet(folder).where(F.col("hops") < hops)
            with membership_checkpointer.next():
                memberships = materialize(
                    lookup_join(memberships, visited, "member", "anti")
                )
        frontier = reader.parquet(f"{folder}/hops={hops}")
        # Any visited neighbor of the frontier must be in the previous or current level.
        recently_visited = reader.parquet(
            *{f"{folder}/hops={max(hops - 1, 0)}", f"{folder}/hops={hops}"}
        )
        frontier_memberships = lookup_join(memberships, frontier, "member", "semi")
        # Materializing the groups gives Spark their size, so a small frontier avoids shuffling the memberships.
        with group_checkpointer.next():
            groups = materialize(
                frontier_memberships.groupBy("group").agg(F.min("member").alias("via"))
            )
        neighbors = (
            lookup_join(memberships, groups, "group", "inner")
            .groupBy("member")
            .agg(F.min("via").alias("via"))
        )
        level = neighbors.join(recently_visited, "member", "anti")

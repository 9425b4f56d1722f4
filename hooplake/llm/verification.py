"""Verification phase of an exact Jaccard similarity join: compare the sets within each candidate group.

Each pair is verified once, in the group of its first common token. Groups too large for one task are split into
slices, which are first searched independently. In a cluster of near-duplicates this resolves most sets, unless all
pairs are requested, and only the unresolved sets are then compared with the other slices.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from enum import Enum
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.llm.prefix_filter import JaccardThreshold
from hooplake.llm.sparse_join import might_contain
from hooplake.llm.tasks import iter_records
from hooplake.operators.joins import lookup_join
from hooplake.scratch import materialize

SLICE_SETS = 400
_SLICE_TOKENS = 500_000
_SUFFIX_DEPTH = 2

_PAIRS_SCHEMA = "group long, id long, partner long, similarity double"
_PAIRS_ARROW_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "id": pa.int64(),
        "partner": pa.int64(),
        "similarity": pa.float64(),
    }
)


class PairSearchMode(Enum):
    """Selects which similar pairs the search returns."""

    ALL_PAIRS = "every pair"
    CONNECTIONS = "enough pairs to connect the same sets as all of them do"
    EARLIER_MATCH = "at least one earlier partner for each set that has any"


class _Member(NamedTuple):
    """A set in a tile. It probes the inverted index if `seeks` is true, and is indexed for later sets if `sought` is."""

    id: int
    size: int
    rests: list[int]
    slice: int
    seeks: bool
    sought: bool
    tokens: list[int]


def _hamming_lower_bound(
    x: list[int],
    x_range: range,
    y: list[int],
    y_range: range,
    depth: int = _SUFFIX_DEPTH,
) -> int:
    """Suffix filter: return a lower bound on the Hamming distance of two sorted token ranges by splitting at pivots."""
    if not (depth and x_range and y_range):
        return abs(len(x_range) - len(y_range))
    mid = y_range[len(y_range) // 2]
    split = bisect_left(x, y[mid], x_range.start, x_range.stop)
    has_pivot = split < x_range.stop and x[split] == y[mid]
    left_bound = _hamming_lower_bound(
        x, range(x_range.start, split), y, range(y_range.start, mid), depth - 1
    )
    right_bound = _hamming_lower_bound(
        x,
        range(split + has_pivot, x_range.stop),
        y,
        range(mid + 1, y_range.stop),
        depth - 1,
    )
    return left_bound + right_bound + (not has_pivot)


def _verify_pair(
    member: _Member,
    rest: int,
    other: _Member,
    other_rest: int,
    threshold: JaccardThreshold,
) -> float | None:
    """Return the Jaccard similarity of two sets that share a token `rest` and `other_rest` positions from their ends.

    Return None if that is not their first common token or the similarity is below `threshold`.
    """
    x = member.tokens
    y = other.tokens
    min_overlap = threshold.least_overlap(member.size, other.size)
    if min(rest, other_rest) < min_overlap or not set(x[:-rest]).isdisjoint(
        y[:-other_rest]
    ):
        return None
    suffixes = (
        x,
        range(len(x) - rest + 1, len(x)),
        y,
        range(len(y) - other_rest + 1, len(y)),
    )
    if _hamming_lower_bound(*suffixes) > rest + other_rest - 2 * min_overlap:
        return None
    overlap = len(set(x[-rest:]).intersection(y[-other_rest:]))
    return (
        overlap / (member.size + other.size - overlap)
        if overlap >= min_overlap
        else None
    )


def _find_matches(
    member: _Member,
    inverted_index: dict,
    threshold: JaccardThreshold,
    should_compare: Callable[[_Member, _Member], bool],
) -> Iterator[tuple[_Member, float]]:
    seen_ids = set()
    for rest in member.rests:
        for other, other_rest in inverted_index[member.tokens[-rest]]:
            if other.id not in seen_ids:
                seen_ids.add(other.id)
                if should_compare(member, other) and (
                    similarity := _verify_pair(
                        member, rest, other, other_rest, threshold
                    )
                ):
                    yield other, similarity


def _search_tile(
    members: Iterable[_Member],
    hub_id: int | None,
    threshold: JaccardThreshold,
    mode: PairSearchMode,
) -> Iterator[tuple]:
    """Yield the similar pairs in a tile. If `hub_id` is given, also yield each unresolved set with a null partner."""
    inverted_index, parents, resolved_ids = defaultdict(list), {}, set()

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    def should_compare(member: _Member, other: _Member) -> bool:
        already_searched = member.slice == other.slice and not member.sought
        return not already_searched and find_root(other.id) != find_root(member.id)

    for member in members:
        parents.setdefault(member.id, member.id)
        for other, similarity in (
            _find_matches(member, inverted_index, threshold, should_compare)
            if member.seeks
            else ()
        ):
            yield member.id, other.id, similarity
            if mode is PairSearchMode.CONNECTIONS:
                parents[find_root(member.id)] = find_root(other.id)
            elif mode is PairSearchMode.EARLIER_MATCH:
                resolved_ids.add(member.id)
                break
        for rest in member.rests if member.sought else ():
            inverted_index[member.tokens[-rest]].append((member, rest))

    if hub_id is not None:
        if mode is PairSearchMode.CONNECTIONS:
            resolved_ids = {
                node for node in parents if find_root(node) == find_root(hub_id)
            }
        yield from ((node, None, None) for node in parents.keys() - resolved_ids)


def _search(
    tiles_df: DataFrame,
    order: Sequence[str],
    threshold: JaccardThreshold,
    mode: PairSearchMode,
) -> DataFrame:
    def iter_results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (group_id, _, hub_id), rows in groupby(
            iter_records(batches), itemgetter(0, 1, 2)
        ):
            members = (
                _Member(*row[3:-1], np.frombuffer(row[-1], np.uint64).tolist())
                for row in rows
            )
            yield from (
                (group_id, *result)
                for result in _search_tile(members, hub_id, threshold, mode)
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_results(batches), 50_000):
            yield pa.record_batch(
                list(map(list, zip(*rows))), schema=_PAIRS_ARROW_SCHEMA
            )

    sorted_df = tiles_df.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", *order
    )
    return materialize(
        sorted_df.select("group", "tile", "hub", *_Member._fields).mapInArrow(
            search_partition, _PAIRS_SCHEMA
        )
    )


def _count_required_slices() -> Column:
    return F.least(
        F.count("*"),
        F.ceil(F.greatest(F.count("*") / SLICE_SETS, F.sum("size") / _SLICE_TOKENS)),
    )


def _index_range(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _build_cross_slice_tiles(
    members_df: DataFrame, unresolved_df: DataFrame
) -> DataFrame:
    """Hash the unresolved sets into buckets (`team`) and build one tile per bucket and slice of each group."""
    members_df = lookup_join(
        members_df, unresolved_df.withColumn("open", F.lit(True)), ["group", "id"]
    ).fillna({"open": False})
    members_df = materialize(members_df.withColumn("hub", F.lit(None).cast("long")))
    bucket_counts_df = (
        members_df.where("open")
        .groupBy("group")
        .agg(_count_required_slices().alias("teams"))
    )
    members_df = lookup_join(members_df, bucket_counts_df, "group", "inner")
    bucket_id = F.pmod(F.xxhash64("id", "group"), "teams")
    probe_df = members_df.where("open").withColumns(
        {"team": bucket_id, "seeks": F.lit(True)}
    )
    build_df = members_df.withColumns(
        {"visited": F.col("slice"), "seeks": F.lit(False)}
    )
    return (
        probe_df.withColumn("visited", F.explode(_index_range("slices")))
        .unionByName(build_df.withColumn("team", F.explode(_index_range("teams"))))
        .withColumns(
            {
                "tile": F.col("team") * F.col("slices") + F.col("visited"),
                "sought": ~F.col("seeks"),
            }
        )
    )


def find_similar_pairs(
    groups_df: DataFrame,
    sets_df: DataFrame,
    threshold: JaccardThreshold,
    mode: PairSearchMode,
    order: Sequence[str] = ("id",),
) -> DataFrame:
    """Return the similar pairs (`id`, `partner`, `similarity`) required by `mode`.

    `groups_df` is the materialized output of `find_candidate_groups`. `sets_df` has one row per `id`, with its
    `tokens` and the `order` columns, which determine which sets count as earlier.
    """
    # The hub is the set with the fewest tokens rarer than the group's: among near-duplicates, the closest to the original.
    rarer_count = F.col("size") - F.col("rests")[0]
    group_stats_df = groups_df.groupBy("group").agg(
        _count_required_slices().alias("slices"),
        F.min_by("id", rarer_count).alias("hub"),
    )
    large_groups_df = materialize(group_stats_df.where("slices > 1"))

    def assign_slices_and_join_sets(
        members_df: DataFrame, token_sets_df: DataFrame
    ) -> DataFrame:
        slice_id = F.coalesce(F.pmod(F.xxhash64("id"), "slices"), F.lit(0))
        return members_df.withColumn("slice", slice_id).join(
            token_sets_df.drop("size"), "id"
        )

    # Replicate the hub to every slice, so that sets connected to it in any slice share a connected component.
    is_replicated = F.equal_null("id", "hub") & F.lit(
        mode is PairSearchMode.CONNECTIONS
    )
    tile_id = F.explode(
        F.when(is_replicated, _index_range("slices")).otherwise(F.array("slice"))
    )
    tiles_df = assign_slices_and_join_sets(
        lookup_join(groups_df, large_groups_df, "group"), sets_df
    ).withColumn("tile", tile_id)
    pairs_df = _search(
        tiles_df.withColumns({"seeks": F.lit(True), "sought": F.lit(True)}),
        order,
        threshold,
        mode,
    )
    if large_groups_df.count():
        members_df = materialize(
            lookup_join(groups_df, large_groups_df, "group", "inner").where(
                ~is_replicated
            )
        )
        members_df = assign_slices_and_join_sets(
            members_df, sets_df.where(might_contain(members_df, "id"))
        )
        tiles_df = _build_cross_slice_tiles(
            members_df, pairs_df.where("partner IS NULL").select("group", "id")
        )
        # An edge can be found from either endpoint, so resolved sets sort first and don't need to probe.
        pairs_df = pairs_df.union(
            _search(
                tiles_df,
                ["open", *order] if mode is PairSearchMode.CONNECTIONS else order,
                threshold,
                mode,
            )
        )
    return pairs_df.where("partner IS NOT NULL").drop("group")

"""The filters of the Jaccard join, tried without Spark on many more collections of sets than a job could be."""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hooplake.llm import prefix_filter, verification
from hooplake.llm.arrays import Lists, sizes_to_offsets, mix64
from hooplake.llm.prefix_filter import (
    OrderedSets,
    JaccardThreshold,
    quantize_frequency,
    to_jaccard_threshold,
)

NEAR_DUPLICATE_SETS = st.frozensets(st.integers(0, 30), max_size=5).map(
    frozenset(range(12)).symmetric_difference
)
SETS = st.frozensets(st.integers(0, 20), max_size=9) | NEAR_DUPLICATE_SETS


def make_ordered_sets(sets: list[frozenset]) -> OrderedSets:
    values = np.array([value for own in sets for value in own], np.int64)
    fingerprints = Lists(
        mix64(values.astype(np.uint64)),
        sizes_to_offsets(np.array(list(map(len, sets)))),
    )
    return OrderedSets.of(
        fingerprints, quantize_frequency(np.bincount(values)[values])
    )._replace(ids=np.arange(len(sets)))


def run_prefix_filter(sets: OrderedSets, threshold: JaccardThreshold) -> list[dict]:
    return prefix_filter._filter_postings(
        pa.table(prefix_filter._build_posting_payloads(sets, threshold, 1)), threshold
    ).to_pylist()


@given(
    st.lists(SETS, min_size=1, max_size=25),
    st.sampled_from([0.3, 0.6, 0.8, 1]),
    st.sampled_from([1, 3, 99]),
)
@settings(deadline=None, max_examples=400)
def test_each_similar_pair_is_verified_in_exactly_one_group(sets, similarity, crowd):
    threshold = to_jaccard_threshold(similarity)
    prepared = make_ordered_sets(sets)
    groups = defaultdict(lambda: defaultdict(list))
    with patch.multiple(prefix_filter, _CROWD=crowd, _PAIRS_AT_ONCE=1):
        for posting in run_prefix_filter(prepared, threshold):
            groups[posting["group"]][posting["id"]].append(posting["rest"])

    def member(at: int, rests: list[int]) -> verification._Member:
        tokens = prepared.tokens.at(at).tolist()
        return verification._Member(
            at, len(sets[at]), sorted(rests, reverse=True), 0, True, True, tokens
        )

    tiles = (
        [member(*own) for own in sorted(group.items())] for group in groups.values()
    )
    searches = (
        verification._search_tile(
            tile, None, threshold, verification.PairSearchMode.ALL_PAIRS
        )
        for tile in tiles
    )
    scores = (
        (b, a, Fraction(len(x & y), len(x | y) or 1))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    )
    wanted = [
        (later, earlier, float(score))
        for later, earlier, score in scores
        if score >= Fraction(*threshold)
    ]
    assert sorted(pair for search in searches for pair in search) == sorted(wanted)


def test_a_set_that_only_shares_its_rarest_token_with_a_crowd_is_not_passed_on():
    values = np.array(
        [
            *(value for copy in range(50) for value in (*range(20), 100 + copy)),
            0,
            *range(1000, 1020),
        ]
    )
    fingerprints = Lists(
        mix64(values.astype(np.uint64)), np.arange(0, len(values) + 1, 21)
    )
    sets = OrderedSets.of(fingerprints, np.where(values == 0, 1, 2))._replace(
        ids=np.arange(51)
    )
    assert {
        posting["id"] for posting in run_prefix_filter(sets, to_jaccard_threshold(0.8))
    } == set(range(50))

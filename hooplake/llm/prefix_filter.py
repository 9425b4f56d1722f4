"""Candidate generation for an exact Jaccard join: assigns sets to small groups so that every similar pair shares one.

All sets sort their tokens in the same global order, rarest first. Two sets that meet the threshold must then share a
token within a short prefix of each (Chaudhuri et al., 2006). Only those prefix tokens are shuffled, and sets that
share one are pruned with a length filter, a positional filter (Xiao et al., 2008) and a bitmap filter (Sandes et al.,
2017). None of the filters produces false negatives.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.errors import InvalidArgument
from hooplake.llm.arrays import (
    Lists,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    find_run_offsets,
)
from hooplake.operators.joins import lookup_join
from hooplake.operators.skew import get_shuffle_partitions
from hooplake.scratch import materialize

# Postings for more frequent tokens might not fit in one task, so they bypass the filters and all become candidates.
MAX_SCREENED_COUNT = 1 << 21
_POSTINGS_PER_BUCKET = 300_000
# Once a set has this many matches on a token, all sets with a match on that token form one group of near-duplicates.
_CROWD = 16
_PAIRS_AT_ONCE = 1 << 17
_FREQUENCY_SHIFT = np.uint64(56)
_FINGERPRINT_MASK = np.uint64((1 << 56) - 1)

# `rest` is the suffix length, including this token. It bounds the overlap of sets whose first common token is this one.
# `token` packs 31 bits of the token (collisions only add candidates) with a low bit that is set if the filters apply.
_POSTING_DTYPE = np.dtype(
    [
        ("token", "u4"),
        ("id", "i8"),
        ("size", "i4"),
        ("rest", "i4"),
        ("low", "u8"),
        ("high", "u8"),
    ]
)


class JaccardThreshold(NamedTuple):
    """Minimum Jaccard similarity, stored as the fraction `above / below` to keep bounds exact. Sizes may be arrays."""

    above: int
    below: int

    def least_partner(self, size):
        """Return the minimum size of a similar set (the length filter), which is also the minimum overlap with one."""
        return -(-size * self.above // self.below)

    def greatest_partner(self, size, overlap):
        """Return the maximum size of a similar set that shares at most `overlap` tokens."""
        return overlap * (self.above + self.below) // self.above - size

    def least_overlap(self, size, other_size):
        return -(-(size + other_size) * self.above // (self.above + self.below))


def to_jaccard_threshold(similarity: float) -> JaccardThreshold:
    fraction = Fraction(similarity).limit_denominator(10_000)
    if not 0 < fraction <= 1:
        raise InvalidArgument("the similarity must be above 0 and at most 1")
    return JaccardThreshold(fraction.numerator, fraction.denominator)


def quantize_frequency(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to one byte on a log scale. Level 0 is reserved for tokens that occur only once."""
    return np.minimum(6 * np.log2(np.maximum(counts, 1)), 255).astype(np.uint8)


class OrderedSets(NamedTuple):
    """Sets with `tokens` sorted rarest first. Tokens that occur only once are omitted, but still count in `sizes`."""

    ids: np.ndarray
    sizes: np.ndarray
    tokens: Lists

    @classmethod
    def of(
        cls, fingerprints: Lists, frequency_levels: np.ndarray | int = 0
    ) -> "OrderedSets":
        """Build ordered sets from token fingerprints.

        Each token packs its frequency level in the high byte with the low 56 bits of its fingerprint. Equal sets get
        the same ID regardless of token order.
        """
        ranked = (
            np.asarray(frequency_levels, np.uint64) << _FREQUENCY_SHIFT
            | fingerprints.values & _FINGERPRINT_MASK
        )
        tokens = Lists(ranked, fingerprints.bounds).distinct()
        ids = (
            Lists(mix64(tokens.values & _FINGERPRINT_MASK), tokens.bounds)
            .sums()
            .view(np.int64)
        )
        return cls(ids, tokens.sizes, tokens.where(tokens.values > _FINGERPRINT_MASK))

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> "OrderedSets":
        packed = batch["tokens"].to_pylist()
        tokens = Lists(
            np.frombuffer(b"".join(packed), np.uint64),
            sizes_to_offsets(np.array(list(map(len, packed))) // 8),
        )
        return cls(batch["id"].to_numpy(), batch["size"].to_numpy(), tokens)

    def to_arrow(self) -> pa.RecordBatch:
        packed = pa.array(
            [self.tokens.at(i).tobytes() for i in range(len(self.ids))], pa.binary()
        )
        return pa.record_batch({"id": self.ids, "size": self.sizes, "tokens": packed})

    def prefix_sizes(self, threshold: JaccardThreshold) -> np.ndarray:
        """Return the number of `tokens` in each set's prefix. A set with an empty prefix cannot match any other."""
        return np.clip(
            self.tokens.sizes - threshold.least_partner(self.sizes) + 1,
            0,
            self.tokens.sizes,
        )


def _build_bitmaps(tokens: Lists) -> Iterator[np.ndarray]:
    """Yield the low and high halves of each set's 128-bit bitmap.

    Each token flips one bit, so the Hamming distance between bitmaps is a lower bound on the number of differing tokens.
    """
    in_upper_half = tokens.values >> np.uint64(6) & np.uint64(1)
    for in_half in (in_upper_half ^ np.uint64(1), in_upper_half):
        cumulative_xor = np.zeros(len(in_half) + 1, np.uint64)
        np.bitwise_xor.accumulate(
            in_half << (tokens.values & np.uint64(63)), out=cumulative_xor[1:]
        )
        yield cumulative_xor[tokens.bounds[1:]] ^ cumulative_xor[tokens.bounds[:-1]]


def _serialize_postings(postings: np.ndarray) -> bytes:
    """Serialize postings in byte-transposed order, so the many zero bytes compress well in the shuffle."""
    return postings.view(np.uint8).reshape(-1, _POSTING_DTYPE.itemsize).T.tobytes()


def _deserialize_postings(payloads: list[bytes]) -> np.ndarray:
    buffers = [
        np.frombuffer(payload, np.uint8)
        .reshape(_POSTING_DTYPE.itemsize, -1)
        .T.tobytes()
        for payload in payloads
    ]
    return np.frombuffer(b"".join(buffers), _POSTING_DTYPE)


def _build_posting_payloads(
    sets: OrderedSets, threshold: JaccardThreshold, num_buckets: int
) -> pa.RecordBatch:
    """Deduplicate `sets` by ID and serialize their prefix token postings into one payload per hash bucket."""
    _, unique_indices = np.unique(sets.ids, return_index=True)
    prefix_sizes = sets.prefix_sizes(threshold)[unique_indices]
    set_indices = np.repeat(unique_indices, prefix_sizes)
    token_indices = concat_ranges(sets.tokens.bounds[unique_indices], prefix_sizes)
    tokens = sets.tokens.values[token_indices]
    should_filter = tokens >> _FREQUENCY_SHIFT < quantize_frequency(
        np.array(MAX_SCREENED_COUNT)
    )
    bucket_ids = mix64(
        np.where(should_filter, tokens, sets.ids[set_indices].view(np.uint64))
    ) % np.uint64(num_buckets)
    order = np.argsort(bucket_ids)
    bucket_ids = bucket_ids[order].view(np.int64)
    set_indices = set_indices[order]
    token_indices = token_indices[order]

    postings = np.empty(len(token_indices), _POSTING_DTYPE)
    postings["token"] = (tokens.astype(np.uint32) << 1 | should_filter)[order]
    postings["rest"] = sets.tokens.bounds[set_indices + 1] - token_indices
    for name, values in zip(
        ("id", "size", "low", "high"),
        (sets.ids, sets.sizes, *_build_bitmaps(sets.tokens)),
    ):
        postings[name] = values[set_indices]
    buckets = Lists(postings, find_run_offsets(bucket_ids))
    payloads = pa.array(
        [_serialize_postings(buckets.at(i)) for i in range(len(buckets.sizes))],
        pa.binary(),
    )
    return pa.record_batch(
        {"bucket": bucket_ids[buckets.bounds[:-1]], "postings": payloads}
    )


def _links(
    postings: np.ndarray, keys: np.ndarray, threshold: JaccardThreshold
) -> np.ndarray:
    """Return a 2 x N array of edges connecting all postings that share a token and whose sets may be similar.

    The postings must be sorted by `keys`, which hold the token index in the high 32 bits and the set size in the low 32.
    """
    sizes = postings["size"].astype(np.int64)
    suffix_lengths = postings["rest"].astype(np.int64)
    low_bits = postings["low"].copy()
    high_bits = postings["high"].copy()
    token_ids = keys >> 32
    # The length and positional filters limit each posting's candidates to a range of set sizes.
    range_start = np.searchsorted(keys, keys - sizes + threshold.least_partner(sizes))
    max_sizes = np.minimum(
        threshold.greatest_partner(sizes, suffix_lengths), (1 << 32) - 1
    )
    range_stop = np.searchsorted(keys, keys - sizes + max_sizes, "right")
    match_counts = np.zeros(len(keys), np.int64)
    is_large_group = np.zeros(len(keys), bool)

    def scan_candidates(
        stop: np.ndarray, should_continue: Callable[[np.ndarray], np.ndarray]
    ) -> list[np.ndarray]:
        """Check each posting's candidates before `stop` in batches, while `should_continue` is true for it."""
        start = range_start.copy()
        active = np.arange(len(keys))
        matches = []
        while len(
            active := active[(start[active] < stop[active]) & should_continue(active)]
        ):
            steps = np.minimum(
                stop[active] - start[active], max(_PAIRS_AT_ONCE // len(active), 1)
            )
            left = np.repeat(active, steps)
            right = concat_ranges(start[active], steps)
            min_overlap = threshold.least_overlap(sizes[left], sizes[right])
            hamming_distance = np.bitwise_count(
                low_bits[left] ^ low_bits[right]
            ) + np.bitwise_count(high_bits[left] ^ high_bits[right])
            passed = (
                (suffix_lengths[right] >= min_overlap)
                & (hamming_distance <= sizes[left] + sizes[right] - 2 * min_overlap)
                & (left != right)
            )
            matches.append(np.stack([left[passed], right[passed]]))
            np.add.at(match_counts, matches[-1].ravel(), 1)
            is_large_group[token_ids[active[match_counts[active] >= _CROWD]]] = True
            start[active] += steps
        return matches

    edges = scan_candidates(
        np.minimum(range_stop, np.arange(len(keys))),
        lambda idx: ~is_large_group[token_ids[idx]],
    )
    # In a large group, one match is enough to include a posting.
    scan_candidates(
        range_stop,
        lambda idx: is_large_group[token_ids[idx]] & (match_counts[idx] == 0),
    )
    members = np.flatnonzero(is_large_group[token_ids] & (match_counts > 0))
    roots = members[np.searchsorted(token_ids[members], token_ids[members])]
    return np.hstack(
        [
            *(pairs[:, ~is_large_group[token_ids[pairs[0]]]] for pairs in edges),
            np.stack([members, roots]),
        ]
    )


def _propagate_min_labels(labels: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the minimum label in each node's connected component."""
    labels = labels.copy()
    while (labels[edges[0]] != labels[edges[1]]).any():
        np.minimum.at(labels, edges.ravel(), labels[edges[::-1].ravel()])
    return labels


def _filter_postings(payloads: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    """Return the postings that may have a match, with the minimum set ID in their connected component as `group`.

    `group` is null for postings that bypassed the filters.
    """
    postings = _deserialize_postings(payloads["postings"].to_pylist())
    tokens, ids, suffix_lengths = (
        postings[name].copy() for name in ("token", "id", "rest")
    )
    order = np.argsort(mix64(ids.view(np.uint64)) + suffix_lengths.astype(np.uint64))
    distinct = order[find_run_offsets(ids[order], suffix_lengths[order])[:-1]]
    to_filter = distinct[tokens[distinct] & 1 == 1]
    bypassed = distinct[tokens[distinct] & 1 == 0]

    keys = (
        np.unique(tokens[to_filter], return_inverse=True)[1] << 32
        | postings["size"][to_filter]
    )
    order = np.argsort(keys)
    to_filter = to_filter[order]
    edges = _links(postings.take(to_filter), keys[order], threshold)
    matched = np.unique(edges)
    groups = pa.chunked_array(
        [
            _propagate_min_labels(ids[to_filter], edges)[matched],
            pa.nulls(len(bypassed), pa.int64()),
        ]
    )
    candidates = postings.take(np.concatenate([to_filter[matched], bypassed]))
    columns = {
        "id": candidates["id"],
        "size": candidates["size"],
        "rest": candidates["rest"],
        "token": candidates["token"].astype(np.int64),
    }
    return pa.table(columns | {"group": groups})


def find_candidate_groups(
    rows: DataFrame,
    extract_sets: Callable[[Iterator[pa.RecordBatch]], Iterator[OrderedSets]],
    threshold: JaccardThreshold,
    total_size: int,
) -> DataFrame:
    """Assign the sets that `extract_sets` yields from the batches of `rows` to candidate groups.

    `total_size` is the approximate sum of the set sizes.

    Returns one row per `id` and `group`, with the set's `size` and, in `rests`, the positions of the prefix tokens that
    put it in that group, counted from the end of the set. Two similar sets always share a group through their first
    common token. A group is identified by its minimum set ID, so near-duplicates that share thousands of tokens still
    form a single group.
    """
    estimated_postings = total_size * (1 - threshold.above / threshold.below + 0.02)
    num_buckets = max(
        get_shuffle_partitions(rows.sparkSession),
        int(estimated_postings / _POSTINGS_PER_BUCKET),
    )
    payloads = rows.mapInArrow(
        lambda batches: (
            _build_posting_payloads(sets, threshold, num_buckets)
            for sets in extract_sets(batches)
        ),
        "bucket long, postings binary",
    )
    candidates = payloads.groupBy("bucket").applyInArrow(
        lambda bucket: _filter_postings(bucket, threshold),
        "id long, size int, rest int, token long, group long",
    )
    candidates = materialize(candidates)
    bypassed = candidates.where("group IS NULL").drop("group")
    grouped = candidates.where("group IS NOT NULL")
    if bypassed.count():
        min_ids = bypassed.groupBy("token").agg(F.min("id").alias("group"))
        grouped = grouped.unionByName(lookup_join(bypassed, min_ids, "token"))
    return grouped.groupBy("id", "group", "size").agg(
        F.sort_array(F.collect_list("rest"), asc=False).alias("rests")
    )

"""Detect documents that contain benchmark items using size-partitioned MinHash (Zhu et al., 2016).

A document contains an item if it has enough of the item's word shingles. MinHash estimates Jaccard similarity instead,
which is near zero between a short item and a long document. Items are therefore partitioned by size, and for each
partition the documents are split into windows small enough that containment implies a similarity MinHash can detect.
An item that shares a MinHash value with any window is then verified against the whole document's shingles.

Text is lowercased and tokenized on whitespace and ASCII punctuation, so matching is robust to reformatting.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.errors import InvalidArgument
from hooplake.llm.arrays import (
    Lists,
    mix64,
    find_sorted_positions,
    concat_ranges,
    find_run_offsets,
)
from hooplake.llm.sparse_join import join_with_prefilter
from hooplake.llm.staging import numbered, unwrap_numbered_rows
from hooplake.llm.tasks import WorkerCachedObject, iter_text_chunks
from hooplake.llm.words import Words, ngrams
from hooplake.scratch import materialize

# Size budget for the benchmark text in one broadcast. Larger benchmarks are searched in multiple passes.
MAX_INDEX_BYTES = 8 << 20
# MinHash false negative rate for an item right at the containment threshold.
MISS_RATE = 1e-6
_PERMUTATIONS = mix64(np.arange(1, 65, dtype=np.uint64)).astype(np.uint32) | np.uint32(
    1
)
_ITEM_OVERHEAD_BYTES = 100

_HITS_SCHEMA = "row long, item_id long, containment double"


def _extract_shingles(texts: pa.Array, n: int) -> Lists:
    return ngrams(
        Words.of(pc.utf8_lower(texts), split_at_punctuation=True).fingerprints(), n
    )


def compute_window_size(item_size: int, containment: float) -> int:
    """Return the largest window size that meets `MISS_RATE` for items with at least `item_size` shingles.

    A shared shingle has the minimum hash in both the item and its window with probability at least
    1 / (size + window - 1), regardless of where the other shared shingles occur in the document.
    """
    similarity = 1 - MISS_RATE ** (1 / len(_PERMUTATIONS))
    return max(1, int(item_size * (containment / similarity - 1)) + 1)


def _compute_signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute MinHash signatures for the segments of `shingles` beginning at `starts`, one row per permutation."""
    hashes32 = shingles.astype(np.uint32)
    return np.stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in _PERMUTATIONS
        ]
    )


class _SizePartition:
    """MinHash LSH index for items of similar size. At such low similarities, one value per band is optimal."""

    def __init__(self, items: Lists, item_indices: np.ndarray, containment: float):
        partition_items = items.take(item_indices)
        self._window = compute_window_size(partition_items.sizes.min(), containment)
        signatures = _compute_signatures(
            partition_items.values, partition_items.bounds[:-1]
        )
        keys = (np.arange(len(_PERMUTATIONS))[:, None] << 32 | signatures).ravel()
        order = np.argsort(keys)
        self._items = Lists(
            item_indices[order % len(item_indices)], find_run_offsets(keys[order])
        )
        self._keys = keys[order][self._items.bounds[:-1]]
        # Prefilter that rejects most values before the binary search.
        self._maybe = np.zeros(1 << min(len(keys).bit_length() + 6, 26), bool)
        self._maybe[signatures & (len(self._maybe) - 1)] = True

    def candidates(self, docs: Lists) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (document index, item indices) for items sharing a MinHash value with any window of a document."""
        window_counts = -(-docs.sizes // self._window)
        window_to_doc = np.repeat(np.arange(len(window_counts)), window_counts)
        signatures = _compute_signatures(
            docs.values,
            docs.bounds[window_to_doc] + concat_ranges(0, window_counts) * self._window,
        )
        permutation, window = np.divmod(
            np.flatnonzero(self._maybe[signatures & (len(self._maybe) - 1)]),
            len(window_to_doc) or 1,
        )
        positions = find_sorted_positions(
            self._keys, permutation << 32 | signatures[permutation, window]
        )
        doc_indices, key_indices = np.divmod(
            np.unique((window_to_doc[window] << 32 | positions)[positions >= 0]),
            1 << 32,
        )
        keys_by_doc = Lists(key_indices, find_run_offsets(doc_indices))
        for index, start in enumerate(keys_by_doc.bounds[:-1]):
            yield doc_indices[start], np.unique(
                self._items.take(keys_by_doc.at(index)).values
            )


class _BenchmarkIndex:
    def __init__(self, items: pa.Table, n: int, containment: float):
        self._n, self._containment = n, containment
        self._ids = items["item_id"].combine_chunks()
        self._items = _extract_shingles(items["text"].combine_chunks(), n).distinct()
        size_classes = np.frexp(self._items.sizes)[1]
        self._partitions = [
            _SizePartition(
                self._items, np.flatnonzero(size_classes == size_class), containment
            )
            for size_class in np.unique(size_classes[size_classes > 0])
        ]

    def hits(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        shingles = _extract_shingles(docs["text"], self._n)
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for partition in self._partitions:
            for doc_index, item_indices in partition.candidates(shingles):
                items = self._items.take(item_indices)
                in_document = (
                    find_sorted_positions(np.sort(shingles.at(doc_index)), items.values)
                    >= 0
                )
                scores = (
                    Lists(in_document.astype(np.int64), items.bounds).sums()
                    / items.sizes
                )
                is_match = scores >= self._containment
                matches.append(
                    (
                        np.full(is_match.sum(), doc_index),
                        item_indices[is_match],
                        scores[is_match],
                    )
                )
        doc_indices, item_indices, scores = map(np.concatenate, zip(*matches))
        columns = {
            "row": docs["row"].take(doc_indices),
            "item_id": self._ids.take(item_indices),
            "containment": scores,
        }
        return pa.record_batch(columns)


def _search_shard(
    texts: DataFrame, items: DataFrame, n: int, containment: float
) -> DataFrame:
    index = WorkerCachedObject(
        texts.sparkSession, partial(_BenchmarkIndex, items.toArrow(), n, containment)
    )
    hits = materialize(
        texts.mapInArrow(
            lambda batches: map(index.value.hits, iter_text_chunks(batches)),
            _HITS_SCHEMA,
        )
    )
    index.release()
    return hits


def _find_hits(
    rows: DataFrame, benchmark: DataFrame, n: int, containment: float
) -> DataFrame:
    if n < 1 or not 0.2 <= containment <= 1:
        raise InvalidArgument(
            "a shingle needs at least one word, and the containment must be from 0.2 to 1"
        )
    texts = rows.select("row", F.make_valid_utf8("doc.text").alias("text"))
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    ).distinct()
    total_bytes = (
        items.agg(
            F.sum(F.zeroifnull(F.octet_length("text")) + _ITEM_OVERHEAD_BYTES)
        ).first()[0]
        or 1
    )
    num_shards = -(-total_bytes // MAX_INDEX_BYTES)
    shards = (
        items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        )
        for shard_id in range(num_shards)
    )
    return reduce(
        DataFrame.union,
        (_search_shard(texts, shard, n, containment) for shard in shards),
    )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, *, n: int = 5, containment: float = 0.8
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, the matching `item_ids` and the maximum `containment` per input row.

    `benchmark` must have `item_id` and `text` columns. A document matches an item if the fraction of the item's
    distinct word n-grams it contains is at least `containment`. Text that is null or shorter than `n` words has no
    n-grams and never matches. Clean documents have empty `item_ids` and a null containment. Duplicate items count once,
    and an item with a null ID flags documents but is omitted from `item_ids`. Document IDs do not affect matching, and
    other columns are ignored. Text is never truncated. Empty input returns no rows; an empty benchmark flags nothing.
    """
    rows = numbered(docs.select("doc_id", "text"))
    hits_by_row = _find_hits(rows, benchmark, n, containment).groupBy("row")
    hit_summary = hits_by_row.agg(
        F.sort_array(F.collect_set("item_id")).alias("ids"),
        F.max("containment").alias("containment"),
    )
    joined = rows.select("row", "doc.doc_id").join(hit_summary, "row", "left")
    contaminated = F.col("containment").isNotNull()
    item_ids = F.coalesce("ids", F.array())
    return joined.select(
        "doc_id",
        contaminated.alias("contaminated"),
        item_ids.alias("item_ids"),
        "containment",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, n: int = 5, containment: float = 0.8
) -> DataFrame:
    """Drop the rows that `detect_contamination` would flag, preserving all columns."""
    rows = numbered(docs)
    return unwrap_numbered_rows(
        join_with_prefilter(
            rows, _find_hits(rows, benchmark, n, containment).select("row"), "anti"
        )
    )

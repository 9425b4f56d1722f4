"""Count hashed features across a corpus using a fixed number of counters."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hooplake.llm.arrays import compress_uints, decompress_uints
from hooplake.llm.tasks import iter_text_chunks

_COUNTERS_PER_CHUNK = 1 << 15
_COUNTER_CHUNK_SCHEMA = "strip long, counts binary"


def get_counter_index(fingerprints: np.ndarray, bits: int) -> np.ndarray:
    """Map each fingerprint to one of `2 ** bits` counters."""
    return (fingerprints >> np.uint64(64 - bits)).view(np.int64)


def count_hashed_features(
    texts: DataFrame, feature_fn: Callable[[pa.Array], np.ndarray], bits: int
) -> np.ndarray:
    """Count the fingerprints that `feature_fn` extracts from the `text` column, using `2 ** bits` counters.

    Each task computes partial counts, which are then summed by counter chunk across the cluster. The data collected
    to the driver is bounded by the number of counters, regardless of corpus size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for chunk in iter_text_chunks(batches):
            np.add.at(counts, get_counter_index(feature_fn(chunk["text"]), bits), 1)
        starts = [
            start
            for start in range(0, len(counts), _COUNTERS_PER_CHUNK)
            if counts[start : start + _COUNTERS_PER_CHUNK].any()
        ]
        if starts:
            yield pa.record_batch(
                {
                    "strip": starts,
                    "counts": [
                        compress_uints(counts[offset : offset + _COUNTERS_PER_CHUNK])
                        for offset in starts
                    ],
                }
            )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            decompress_uints(counts)
            for batch in batches
            for counts in batch["counts"].to_pylist()
        )
        yield pa.record_batch(
            {"strip": [key[0].as_py()], "counts": [compress_uints(total)]}
        )

    counter_chunks = (
        texts.select("text")
        .mapInArrow(count_partition, _COUNTER_CHUNK_SCHEMA)
        .groupBy("strip")
        .applyInArrow(merge_counts, _COUNTER_CHUNK_SCHEMA)
    )
    totals = np.zeros(1 << bits, np.int64)
    for start, counts in counter_chunks.collect():
        totals[start : start + _COUNTERS_PER_CHUNK] = decompress_uints(counts)
    return totals

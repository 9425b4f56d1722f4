"""Compute corpus-wide totals per n-gram and join them back to each occurrence.

This is equivalent to `sum(value) OVER (PARTITION BY ngram)` on the exploded n-grams. One row per n-gram would shuffle
many times the corpus size, and frequent n-grams would cause severe skew, so the same plan runs in columnar form:

1. Documents are materialized in blocks of a few megabytes.
2. Each block explodes and pre-aggregates its n-grams, then sends one payload of sorted keys to each hash partition.
3. Each partition merges its payloads into global totals for its keys and joins each payload to those totals.
4. The replies contain only totals, in request order, and are cogrouped with the blocks.

A key costs about six bytes per block that contains it, regardless of frequency. With more than `2 ** FAN_OUT_BITS`
blocks, intermediate relays merge the payloads (tree aggregation). This limits each task to about one block's worth of
keys and avoids tiny payloads at any corpus size.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.llm.arrays import (
    Lists,
    sizes_to_offsets,
    compress_uints,
    decompress_uints,
    find_run_offsets,
)
from hooplake.llm.tasks import iter_records, iter_text_chunks
from hooplake.scratch import materialize

BLOCK_BYTES = 4 << 20
FAN_OUT_BITS = 9
_BLOCKS_PER_TASK = 1 << 20

_PAYLOAD_SCHEMA = "sender long, part long, keys binary, values binary"
_REPLY_SCHEMA = "sender long, part long, changes binary"

# Reduces values sorted by key, given the offsets of each key's run. Must be associative.
Combine = Callable[[np.ndarray, np.ndarray], np.ndarray]


def add(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, bounds[:-1])


class Block(NamedTuple):
    """A batch of document `rows` and the `fingerprints` extracted from each document's text."""

    number: int
    rows: pa.RecordBatch
    fingerprints: Lists


class AggregationSpec(NamedTuple):
    """An aggregation by key. `entries` maps a block to uniformly distributed uint64 keys and their values."""

    entries: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    combine: Combine = add


class _Table(NamedTuple):
    """Entries aggregated by key. `slots` maps each input entry to its index in `keys`."""

    keys: np.ndarray
    values: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, combine: Combine) -> "_Table":
        order = np.argsort(keys)
        keys = keys[order]
        offsets = find_run_offsets(keys)
        slots = np.empty(len(keys), np.int64)
        slots[order] = Lists(keys, offsets).owners
        return cls(keys[offsets[:-1]], combine(values[order], offsets), slots)

    def parcels(self, sender: int, partition_bits: int) -> pa.RecordBatch:
        """Partition the keys by their top `partition_bits` bits and build one payload per partition."""
        partition_ids = (self.keys >> np.uint64(64 - partition_bits)).view(np.int64)
        ranges = list(pairwise(find_run_offsets(partition_ids)))
        return pa.record_batch(
            {
                "sender": [sender] * len(ranges),
                "part": [partition_ids[start] for start, _ in ranges],
                "keys": [
                    compress_uints(np.diff(self.keys[start:stop], prepend=np.uint64(0)))
                    for start, stop in ranges
                ],
                "values": [
                    compress_uints(self.values[start:stop]) for start, stop in ranges
                ],
            }
        )

    def totals(self, replies: pa.Table) -> np.ndarray:
        """Decode each entry's corpus-wide total from the replies to this table's payloads."""
        xor_deltas = [
            decompress_uints(part)
            for part in replies.sort_by("part")["changes"].to_pylist()
        ]
        return (
            self.values ^ np.concatenate(xor_deltas) if xor_deltas else self.values
        )[self.slots]


def _merge_payloads(payloads: pa.Table, combine: Combine) -> tuple[_Table, Lists]:
    """Aggregate `payloads` by key, returning the merged table and each payload's partial totals."""
    keys = np.concatenate(
        [
            np.cumsum(decompress_uints(key_deltas))
            for key_deltas in payloads["keys"].to_pylist()
        ]
    )
    values = [decompress_uints(values) for values in payloads["values"].to_pylist()]
    partial_totals = Lists(
        np.concatenate(values),
        sizes_to_offsets(np.array([len(part) for part in values])),
    )
    return _Table.of(keys, partial_totals.values, combine), partial_totals


def _build_replies(
    payloads: pa.Table, combine: Combine, relay_replies: pa.Table | None = None
) -> pa.Table:
    """Build one reply per payload with the XOR of the global and partial totals, which is zero for most keys."""
    table, partial_totals = _merge_payloads(payloads, combine)
    totals = (
        table.values[table.slots]
        if relay_replies is None
        else table.totals(relay_replies)
    )
    xor_deltas = [
        compress_uints(part)
        for part in np.split(
            totals ^ partial_totals.values, partial_totals.bounds[1:-1]
        )
    ]
    return payloads.select(["sender", "part"]).append_column(
        "changes", pa.array(xor_deltas)
    )


def _get_partition_bits(num_senders: int) -> int:
    return min(max((num_senders - 1).bit_length(), 3), FAN_OUT_BITS)


def _aggregate_and_reply(
    payloads: DataFrame, num_senders: int, partition_bits: int, combine: Combine
) -> DataFrame:
    """Aggregate `payloads`, partitioned by the top `partition_bits` bits of their keys, and return a reply for each."""
    num_relays = -(-num_senders >> FAN_OUT_BITS)
    if num_relays <= 1:
        return payloads.groupBy("part").applyInArrow(
            lambda group: _build_replies(group, combine), _REPLY_SCHEMA
        )

    extra_bits = _get_partition_bits(num_relays)

    def merge_and_repartition(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return pa.table(
            _merge_payloads(group, combine)[0].parcels(
                key[0].as_py(), partition_bits + extra_bits
            )
        )

    routed_payloads = materialize(
        payloads.withColumn("relay", F.pmod(F.xxhash64("sender"), F.lit(num_relays)))
    )
    relay_payloads = materialize(
        routed_payloads.groupBy("relay", "part").applyInArrow(
            merge_and_repartition, _PAYLOAD_SCHEMA
        )
    )
    relay_replies = _aggregate_and_reply(
        relay_payloads, num_relays, partition_bits + extra_bits, combine
    ).withColumn("coarse", F.shiftright("part", extra_bits))
    return (
        routed_payloads.groupBy("relay", "part")
        .cogroup(relay_replies.groupBy("sender", "coarse"))
        .applyInArrow(
            lambda group, replies: _build_replies(group, combine, replies),
            _REPLY_SCHEMA,
        )
    )


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 1), use_threads=False)
    first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
    for block_id, chunk in enumerate(
        iter_text_chunks(batches, BLOCK_BYTES), first_block_id
    ):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
            writer.write_batch(chunk)
        yield pa.record_batch(
            {"number": [block_id], "content": [sink.getvalue().to_pybytes()]}
        )


def map_with_totals(
    docs: DataFrame,
    fingerprint_fn: Callable[[pa.Array], Lists],
    specs: Sequence[AggregationSpec],
    map_fn: Callable[[Block, Iterator[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `map_fn` to each block of `docs`, passing one array of per-entry corpus totals for each of `specs`.

    `fingerprint_fn` converts the `text` column of `docs` to the fingerprints used by the other callbacks. The blocks
    and replies are materialized, one aggregation at a time, so they stay consistent if an executor is lost.
    """
    blocks = materialize(
        docs.mapInArrow(_serialize_blocks, "number long, content binary")
    )
    num_blocks = blocks.count()
    partition_bits = _get_partition_bits(num_blocks)

    def deserialize_block(block_id: int, content: bytes) -> Block:
        batch = pa.ipc.open_stream(
            content, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()
        return Block(block_id, batch, fingerprint_fn(batch["text"]))

    def run_aggregation(spec: AggregationSpec) -> DataFrame:
        def build_payloads(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, content in iter_records(batches):
                table = _Table.of(
                    *spec.entries(deserialize_block(block_id, content)), spec.combine
                )
                if len(table.keys):
                    yield table.parcels(block_id, partition_bits)

        return materialize(
            _aggregate_and_reply(
                blocks.mapInArrow(build_payloads, _PAYLOAD_SCHEMA),
                num_blocks,
                partition_bits,
                spec.combine,
            )
        )

    def map_block(serialized_block: pa.Table, replies: pa.Table) -> pa.Table:
        block = deserialize_block(
            serialized_block["number"][0].as_py(),
            serialized_block["content"][0].as_py(),
        )
        spec_indices = replies["total"].to_numpy()
        totals = (
            _Table.of(*spec.entries(block), spec.combine).totals(
                replies.filter(spec_indices == index)
            )
            for index, spec in enumerate(specs)
        )
        return map_fn(block, totals)

    replies = [
        run_aggregation(spec).withColumn("total", F.lit(index))
        for index, spec in enumerate(specs)
    ]
    replies_by_sender = reduce(DataFrame.union, replies).groupBy("sender")
    return (
        blocks.groupBy("number")
        .cogroup(replies_by_sender)
        .applyInArrow(map_block, schema)
    )

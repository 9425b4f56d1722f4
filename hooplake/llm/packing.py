"""Packing of examples into training sequences, with simultaneous limits on tokens, segments and loss tokens.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011). Each task packs its own partition, one
pool of segments at a time, so packing needs no shuffle and memory use doesn't grow with the input.

The `pack_` functions return one row per segment of an example, with the example's key columns followed by:

- `start`, `length` and `example_tokens`: the segment's token offset in the example, its length, and the example's;
- `loss_tokens`: the number of tokens that contribute to the loss;
- `loss_mask`: one byte (0 or 1) per token, where a null mask means that all tokens contribute;
- `token_ids`: little-endian unsigned 32-bit integers;
- `sequence_id` and `offset`: the segment's sequence and its offset in it. Segments are contiguous from offset 0.

An example is split only if it exceeds a limit on its own, and is never truncated. Empty input produces no segments.
The assignment of examples to sequences depends on input partitioning and order, so write the result before deriving
multiple tables from it.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hooplake.errors import InvalidArgument
from hooplake.llm.arrays import (
    Lists,
    sizes_to_offsets,
    find_run_offsets,
    slice_by_budget,
)
from hooplake.llm.tasks import iter_text_chunks
from hooplake.llm.tokenizer import broadcast_encoder

POOL_PIECES = 2048
# Longer conversations are split into multiple examples to bound the size of each aggregation group.
MAX_TURNS = 256
_ENCODED_BYTES = 2 << 20

_SEGMENTS_SCHEMA = (
    "start long, length long, example_tokens long, loss_tokens long, loss_mask binary, token_ids binary,"
    " sequence_id long, offset long"
)


class SequenceLimits(NamedTuple):
    """Capacity limits for one sequence. If `loss_tokens` is None, every token may contribute to the loss."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int | None = None

    @property
    def capacity(self) -> tuple[int, int, int]:
        return (
            self.tokens,
            self.segments,
            self.tokens if self.loss_tokens is None else self.loss_tokens,
        )


class _Examples(NamedTuple):
    """A batch of examples: key columns, token IDs and a per-token loss mask (None means all tokens contribute)."""

    names: pa.RecordBatch
    ids: Lists
    bears_loss: np.ndarray | None


def place(tokens: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits) -> Lists:
    """Greedily pack segments of the given sizes into sequences, and return each sequence's segment indices.

    Among the segments that fit, each step picks the one whose demand vector has the largest dot product with the
    remaining capacity, breaking ties by lowest index. Both vectors are normalized by the limits, and each dimension is
    weighted by the pool's mean demand for it.
    """
    capacity = np.array(limits.capacity)
    demands = np.stack([tokens, np.ones_like(tokens), loss_tokens])
    normalized_demands = demands / capacity[:, None]
    if normalized_demands.max() > 1:
        raise ValueError("a piece exceeds a limit on its own")
    weighted_demands = (
        normalized_demands * (normalized_demands.mean(axis=1) / capacity)[:, None]
    )
    # Packed segments get a sentinel length above the token limit, so they can't be picked again.
    pending_lengths = tokens.copy()
    order = []
    bounds = [0]
    while len(order) < len(tokens):
        remaining = capacity.copy()
        while remaining[0] and remaining[1]:
            candidates = np.flatnonzero(
                (pending_lengths <= remaining[0]) & (loss_tokens <= remaining[2])
            )
            if len(candidates) == 0:
                break
            best = candidates[(remaining @ weighted_demands)[candidates].argmax()]
            remaining -= demands[:, best]
            pending_lengths[best] = limits.tokens + 1
            order.append(best)
        bounds.append(len(order))
    return Lists(np.array(order), np.array(bounds))


def _split_examples(examples: _Examples, limits: SequenceLimits) -> pa.Table:
    """Split each example into the fewest segments that satisfy the limits."""
    (keys, ids, loss_mask), (max_tokens, _, max_loss) = examples, limits.capacity
    loss_offsets = None if loss_mask is None else sizes_to_offsets(loss_mask)
    split_points = [ids.bounds]
    starts = ids.bounds[:-1]
    ends = ids.bounds[1:]
    while len(starts):
        if loss_offsets is None:
            loss_limit_stops = starts + max_loss
        else:
            loss_limit_stops = (
                np.searchsorted(loss_offsets, loss_offsets[starts] + max_loss, "right")
                - 1
            )
        stops = np.minimum(starts + max_tokens, loss_limit_stops)
        starts = stops[stops < ends]
        ends = ends[stops < ends]
        split_points.append(starts)

    bounds = np.unique(np.concatenate(split_points))
    example_indices = np.searchsorted(ids.bounds, bounds[:-1], "right") - 1

    def serialize_segments(values: np.ndarray) -> pa.Array:
        return pa.array(
            [values[start:stop].tobytes() for start, stop in pairwise(bounds)],
            pa.binary(),
        )

    columns = {
        "start": bounds[:-1] - ids.bounds[example_indices],
        "length": np.diff(bounds),
        "example_tokens": ids.sizes[example_indices],
        "loss_tokens": np.diff(
            bounds if loss_offsets is None else loss_offsets[bounds]
        ),
        "loss_mask": (
            pa.nulls(len(example_indices), pa.binary())
            if loss_mask is None
            else serialize_segments(loss_mask)
        ),
        "token_ids": serialize_segments(ids.values.astype("<u4", copy=False)),
    }
    return pa.table(
        dict(zip(keys.column_names, keys.take(example_indices).columns)) | columns
    )


def _pack_batches(
    examples: Iterable[_Examples], limits: SequenceLimits
) -> Iterator[pa.RecordBatch]:
    next_id, pool_size = TaskContext.get().partitionId() << 32, max(
        POOL_PIECES, 2 * limits.segments
    )

    def assign_sequences(pool: pa.Table) -> pa.Table:
        sequences = place(
            pool["length"].to_numpy(), pool["loss_tokens"].to_numpy(), limits
        )
        pool = pool.take(sequences.values)
        pool_offsets = sizes_to_offsets(pool["length"].to_numpy())
        offsets = pool_offsets[:-1] - pool_offsets[sequences.bounds[sequences.owners]]
        return pool.append_column(
            "sequence_id", [next_id + sequences.owners]
        ).append_column("offset", [offsets])

    pending = None
    for batch in examples:
        segments = _split_examples(batch, limits)
        pending = segments if pending is None else pa.concat_tables([pending, segments])
        # Keep some segments buffered to avoid a small final pool, which would pack poorly.
        while pending.num_rows >= 1.5 * pool_size:
            packed = assign_sequences(pending[:pool_size])
            # The last sequence may be underfilled, so carry its segments over to the next pool.
            carryover_start = find_run_offsets(packed["sequence_id"].to_numpy())[-2]
            next_id = packed["sequence_id"][-1].as_py()
            pending = pa.concat_tables(
                [
                    packed[carryover_start:].select(pending.column_names),
                    pending[pool_size:],
                ]
            )
            yield from packed[:carryover_start].to_batches()
    if pending is not None and pending.num_rows:
        yield from assign_sequences(pending).to_batches()


def _pack(
    rows: DataFrame,
    names: list[str],
    extract_examples: Callable[[Iterator[pa.RecordBatch]], Iterator[_Examples]],
    limits: SequenceLimits,
) -> DataFrame:
    """Apply `extract_examples` to the batches of `rows` and pack the results in the same Python worker."""
    if min(limits.capacity) < 1:
        raise InvalidArgument("every limit must be positive")
    schema = StructType(
        [*rows.select(*names).schema, *StructType.fromDDL(_SEGMENTS_SCHEMA)]
    ).toNullable()
    return rows.mapInArrow(
        lambda batches: _pack_batches(extract_examples(batches), limits), schema
    )


def _append_end_token(ids: Lists, eos_id: int) -> Lists:
    return Lists(
        np.insert(ids.values, ids.bounds[1:], eos_id),
        ids.bounds + np.arange(len(ids.bounds)),
    )


def pack_examples(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Pack tokenized examples, given as rows of `example_id`, a `token_ids` array and a boolean `loss_mask` array.

    A token contributes to the loss unless its mask entry is false; the mask may be null or too short. Null tokens are
    dropped, and an example without tokens produces no segments. Duplicate rows are packed separately, and other
    columns are ignored.
    """
    tokens_with_mask = F.transform(
        "token_ids",
        lambda token, i: F.struct(
            token.alias("id"), F.get("loss_mask", i).alias("bears")
        ),
    )
    tokens = F.filter(tokens_with_mask, lambda token: token["id"].isNotNull())
    rows = examples.select("example_id", tokens.alias("tokens")).select(
        "example_id", "tokens.id", "tokens.bears"
    )

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[_Examples]:
        for batch in batches:
            loss_mask = (
                batch["bears"].flatten().fill_null(True).to_numpy(zero_copy_only=False)
            )
            yield _Examples(
                batch.select(["example_id"]), Lists.from_arrow(batch["id"]), loss_mask
            )

    return _pack(rows, ["example_id"], extract_examples, limits)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenize each document, append `eos_id` and pack the result. Segments are keyed by `doc_id`.

    All tokens contribute to the loss. A null or empty text produces only `eos_id`. Rows with a null or duplicate ID
    are packed separately, and other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[_Examples]:
        for chunk in iter_text_chunks(batches, _ENCODED_BYTES):
            yield _Examples(
                chunk.select(["doc_id"]),
                _append_end_token(encoder.value.encode(chunk["text"]), eos_id),
                None,
            )

    return _pack(docs.select("doc_id", "text"), ["doc_id"], tokenize_documents, limits)


def pack_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Tokenize and pack conversations, given as rows of `conv_id`, `turn`, `role` and `text`.

    Each turn ends with `eos_id`, and only turns from `loss_role` contribute to the loss. Segments are keyed by
    `conv_id` and `part`, which is `turn // MAX_TURNS`. Rows with a null `conv_id` or `turn` are dropped. Rows for the
    same turn are deduplicated by keeping the maximum (`role`, `text`). A null text is treated as empty, a turn with a
    null role is excluded from the loss, and other columns are ignored.
    """
    encoder = broadcast_encoder(turns.sparkSession, tokenizer_path)
    unique_turns = turns.dropna(subset=["conv_id", "turn"]).groupBy("conv_id", "turn")
    unique_turns = unique_turns.agg(F.max(F.struct("role", "text")).alias("said"))
    turn = F.struct(
        "turn",
        F.equal_null("said.role", F.lit(loss_role)).alias("learned"),
        "said.text",
    )
    rows = unique_turns.groupBy(
        "conv_id", F.floor(F.col("turn") / MAX_TURNS).alias("part")
    ).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.sum(F.zeroifnull(F.octet_length("said.text"))).alias("bytes"),
    )

    def tokenize_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[_Examples]:
        for batch in batches:
            for row_slice in slice_by_budget(batch["bytes"].to_numpy(), _ENCODED_BYTES):
                flat_turns = batch["turns"][row_slice].flatten()
                turn_counts = batch["turns"][row_slice].value_lengths().to_numpy()
                turn_tokens = _append_end_token(
                    encoder.value.encode(flat_turns.field("text")), eos_id
                )
                loss_mask = np.repeat(
                    flat_turns.field("learned").to_numpy(zero_copy_only=False),
                    turn_tokens.sizes,
                )
                ids = Lists(
                    turn_tokens.values,
                    turn_tokens.bounds[sizes_to_offsets(turn_counts)],
                )
                yield _Examples(
                    batch[row_slice].select(["conv_id", "part"]), ids, loss_mask
                )

    return _pack(
        rows.sortWithinPartitions("conv_id", "part"),
        ["conv_id", "part"],
        tokenize_conversations,
        limits,
    )


def build_training_sequences(
    segments: DataFrame, length: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate the stored segments from a `pack_` function into one row per training sequence.

    Returns `sequence_id`, the ordered `segment_lengths`, and `token_ids` and `loss_mask` in the same binary encoding as
    the segments. Both are padded to `length` tokens, with `pad_id` and zeros respectively. Longer sequences are not
    truncated, empty input gives an empty result, and other columns are ignored. The packing limits bound the size of
    each aggregation group.
    """
    default_mask = F.rpad(F.lit(b""), F.col("length").cast("int"), F.lit(b"\x01"))
    segment = F.struct(
        "offset",
        "length",
        "token_ids",
        F.coalesce("loss_mask", default_mask).alias("loss_mask"),
    )
    pad_length = F.greatest(length - F.sum("length"), F.lit(0)).cast("int")
    sequences = segments.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(segment)).alias("pieces"), pad_length.alias("room")
    )

    def concat_and_pad(name: str, pad_bytes: bytes) -> Column:
        concatenated = F.aggregate(
            f"pieces.{name}", F.lit(b""), lambda acc, x: F.concat(acc, x)
        )
        return F.concat(
            concatenated,
            F.rpad(F.lit(b""), F.col("room") * len(pad_bytes), F.lit(pad_bytes)),
        ).alias(name)

    ids = concat_and_pad("token_ids", pad_id.to_bytes(4, "little"))
    mask = concat_and_pad("loss_mask", b"\x00")
    return sequences.select(
        "sequence_id", F.col("pieces.length").alias("segment_lengths"), ids, mask
    )

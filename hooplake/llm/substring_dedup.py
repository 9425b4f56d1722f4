"""Substring deduplication: remove long word spans that appear in a reference corpus or repeat within the corpus.

The reference is split into shards, and a suffix automaton is built and broadcast for each one. Documents are streamed
through the automata to compute matching statistics, and maximal matches that meet the minimum length are removed.

When deduplicating the corpus against itself, streaming all text through every shard would be quadratic. Instead, n-gram
fingerprints first identify the shard holding each n-gram's first occurrence. A shard indexes only the passages that
will be looked up, and each text segment is routed only to the shard that can match it. The hottest shards are
broadcast, up to a fixed word budget. The rest are built on the executors after a shuffle co-locates their passages
with the text to match.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import accumulate, batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.errors import InvalidArgument
from hooplake.llm.arrays import Lists, find_run_offsets
from hooplake.llm.blocks import Block, AggregationSpec, map_with_totals
from hooplake.llm.sparse_join import join_with_prefilter
from hooplake.llm.staging import numbered, stored_result, unwrap_numbered_rows
from hooplake.llm.suffix_automaton import Match, SuffixAutomaton
from hooplake.llm.tasks import (
    WorkerCachedObject,
    iter_records,
    iter_text_chunks,
    iter_text_slices,
)
from hooplake.llm.words import Words, ngrams
from hooplake.operators.skew import Salting
from hooplake.scratch import materialize

SHARD_WINDOWS = 1 << 15
_SHARDS_PER_BLOCK = 1 << 16
_MAX_BROADCAST_SHARDS = 500
_PASSAGE_WINDOWS = 1000

_SEGMENTS_SCHEMA = "shard long, streamed boolean, row long, start long, words binary"
_SPANS_SCHEMA = "row long, start long, stop long"
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>"


class _Segment(NamedTuple):
    """A document's word fingerprints from offset `start`, either indexed by `shard` or `streamed` through it."""

    shard: int
    streamed: bool
    row: int
    start: int
    words: bytes

    def fingerprints(self) -> list[int]:
        return np.frombuffer(self.words, np.uint64).tolist()


class _Shard:
    def __init__(self, passages: Iterable[_Segment]):
        passages = sorted(passages)
        self._places = [(passage.row, passage.start) for passage in passages]
        self._automaton = SuffixAutomaton(
            passage.fingerprints() for passage in passages
        )

    def spans(self, text: _Segment, min_words: int) -> Iterator[tuple[int, int, int]]:
        """Yield the matching (row, start, stop) spans in both `text` and this shard's passages."""
        matches = list(self._automaton.maximal_matches(text.fingerprints(), min_words))
        yield from (
            (text.row, text.start + start, text.start + stop)
            for start, stop in _merge_match_spans(matches)
        )
        for length, passage_idx, offset in {match[1:] for match in matches}:
            row, start = self._places[passage_idx]
            yield row, start + offset, start + offset + length


def _merge_match_spans(matches: Iterable[Match]) -> list[list[int]]:
    """Merge overlapping or adjacent `matches` into [start, stop] spans. The matches must be sorted by position."""
    spans = []
    for match in matches:
        if not spans or match.start > spans[-1][1]:
            spans.append([match.start, match.start])
        spans[-1][1] = match.start + match.length
    return spans


def _assign_shards(block: Block, windows: Lists) -> np.ndarray:
    return (
        block.number * _SHARDS_PER_BLOCK
        + np.arange(len(windows.values)) // SHARD_WINDOWS
    )


def _build_shard_claims(block: Block, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's fingerprint and claim, which packs its shard id with a uniqueness flag in the low bit."""
    windows = ngrams(block.fingerprints, min_words)
    return windows.values, (_assign_shards(block, windows) * 2 + 1).view(np.uint64)


def _resolve_shard_claims(claims: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(claims, bounds[:-1]) & ~(np.diff(bounds) > 1).astype(
        np.uint64
    )


def _build_candidate_segments(
    block: Block, totals: Iterator[np.ndarray], min_words: int
) -> pa.Table:
    """Merge consecutive, possibly duplicated n-grams with the same shard and `streamed` flag into segments."""
    claims = next(totals).view(np.int64)
    windows = ngrams(block.fingerprints, min_words)
    candidates = np.flatnonzero(claims & 1 == 0)
    shards = claims[candidates] // 2
    doc_indices = windows.owners[candidates]
    starts = candidates - windows.bounds[doc_indices]
    is_streamed = np.ones(len(candidates), bool)
    _, first_indices = np.unique(windows.values[candidates], return_index=True)
    is_streamed[first_indices] = (
        shards[first_indices]
        != _assign_shards(block, windows)[candidates[first_indices]]
    )

    run_offsets = find_run_offsets(
        shards, is_streamed, doc_indices, starts - np.arange(len(starts))
    )
    run_starts = run_offsets[:-1]
    sizes = np.diff(run_offsets) + min_words - 1
    offsets = block.fingerprints.bounds[doc_indices[run_starts]] + starts[run_starts]
    words = [
        block.fingerprints.values[offset : offset + size].tobytes()
        for offset, size in zip(offsets, sizes)
    ]
    row_ids = block.rows["row"].take(doc_indices[run_starts])
    columns = [
        shards[run_starts],
        is_streamed[run_starts],
        row_ids,
        starts[run_starts],
        pa.array(words, pa.binary()),
    ]
    return pa.table(columns, names=_Segment._fields)


def _batch_spans(spans: Iterable[tuple[int, int, int]]) -> Iterator[pa.RecordBatch]:
    for batch in batched(spans, 100_000):
        yield pa.record_batch(
            list(map(list, zip(*set(batch)))), names=["row", "start", "stop"]
        )


def _select_hot_shards(segments_df: DataFrame, max_words: int) -> list[int]:
    """Return the shards with the highest ratio of streamed to indexed words, up to `max_words` indexed in total."""
    word_count = F.length("words") / 8
    shard_stats_df = segments_df.groupBy("shard").agg(
        F.sum(F.when(~F.col("streamed"), word_count)).alias("size"),
        F.sum(word_count).alias("traffic"),
    )
    ranked_df = shard_stats_df.where(F.col("size") <= max_words).orderBy(
        F.col("size") / F.col("traffic"), "shard"
    )
    top_shards = ranked_df.limit(_MAX_BROADCAST_SHARDS).collect()
    return [
        row.shard
        for row, running_total in zip(
            top_shards, accumulate(row.size for row in top_shards)
        )
        if running_total <= max_words
    ]


def _find_spans_by_broadcast(segments_df: DataFrame, min_words: int) -> DataFrame:
    passages = sorted(
        map(
            _Segment._make,
            iter_records(segments_df.where("NOT streamed").toArrow().to_batches()),
        )
    )
    shards = {
        shard_id: _Shard(shard_passages)
        for shard_id, shard_passages in groupby(passages, attrgetter("shard"))
    }
    cached_shards = WorkerCachedObject(segments_df.sparkSession, lambda: shards)

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int]]:
        for segment in map(_Segment._make, iter_records(batches)):
            yield from cached_shards.value[segment.shard].spans(segment, min_words)

    return segments_df.where("streamed").mapInArrow(
        lambda batches: _batch_spans(find_spans(batches)), _SPANS_SCHEMA
    )


def _find_spans_by_shuffle(segments_df: DataFrame, min_words: int) -> DataFrame:
    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int]]:
        for (_, is_streamed), segments in groupby(
            map(_Segment._make, iter_records(batches)), attrgetter("shard", "streamed")
        ):
            if not is_streamed:
                shard = _Shard(set(segments))
            else:
                yield from (
                    span
                    for segment in segments
                    for span in shard.spans(segment, min_words)
                )

    # Salt skewed shards to spread their text over several tasks, each of which builds its own automaton.
    salting = Salting(segments_df, ["shard"])
    streamed_df = salting.scatter(segments_df.where("streamed"), by="row")
    salted_df = salting.replicate(segments_df.where("NOT streamed")).unionByName(
        streamed_df
    )
    passages_first_df = salted_df.repartition(*salting.on).sortWithinPartitions(
        *salting.on, "streamed"
    )
    return passages_first_df.select(*_Segment._fields).mapInArrow(
        lambda batches: _batch_spans(find_spans(batches)), _SPANS_SCHEMA
    )


def _group_spans_by_document(spans_df: DataFrame) -> DataFrame:
    """Collect the spans of each `row` into `starts` and `stops` arrays. Spans may overlap."""
    # Keeping one span per start bounds a document's spans by its word count, however often its passages are duplicated.
    longest_spans_df = spans_df.groupBy("row", "start").agg(F.max("stop").alias("stop"))
    grouped_df = longest_spans_df.groupBy("row").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")
    )
    return grouped_df.select(
        "row", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops")
    )


@stored_result
def _find_spans_within_corpus(
    texts: DataFrame, min_words: int, broadcast_words: int
) -> DataFrame:
    segments_df = map_with_totals(
        texts,
        lambda text: Words.of(text).fingerprints(),
        [
            AggregationSpec(
                partial(_build_shard_claims, min_words=min_words), _resolve_shard_claims
            )
        ],
        partial(_build_candidate_segments, min_words=min_words),
        _SEGMENTS_SCHEMA,
    )
    segments_df = materialize(segments_df)
    is_hot_shard = F.col("shard").isin(_select_hot_shards(segments_df, broadcast_words))
    spans_df = _find_spans_by_broadcast(segments_df.where(is_hot_shard), min_words)
    return _group_spans_by_document(
        spans_df.union(
            _find_spans_by_shuffle(segments_df.where(~is_hot_shard), min_words)
        )
    )


def _split_reference_passages(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Split word fingerprints into bounded-length passages that overlap so every n-gram is fully contained in one."""
    for chunk in iter_text_chunks(batches):
        fingerprints = Words.of(chunk["text"]).fingerprints()
        passages = (
            fingerprints.at(doc_idx)[
                start : start + _PASSAGE_WINDOWS + min_words - 1
            ].tobytes()
            for doc_idx, size in enumerate(fingerprints.sizes)
            for start in range(0, size - min_words + 1, _PASSAGE_WINDOWS)
        )
        yield pa.record_batch({"words": pa.array(passages, pa.binary())})


def _find_spans_in_shard(
    texts: DataFrame, passages_df: DataFrame, min_words: int
) -> DataFrame:
    automaton = SuffixAutomaton(
        np.frombuffer(words, np.uint64).tolist() for (words,) in passages_df.collect()
    )
    cached_automaton = WorkerCachedObject(texts.sparkSession, lambda: automaton)

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int]]:
        for chunk in iter_text_chunks(batches):
            fingerprints = Words.of(chunk["text"]).fingerprints()
            for doc_idx, row in enumerate(chunk["row"].to_pylist()):
                matches = cached_automaton.value.maximal_matches(
                    fingerprints.at(doc_idx).tolist(), min_words
                )
                yield from (
                    (row, start, stop) for start, stop in _merge_match_spans(matches)
                )

    spans_df = materialize(
        texts.mapInArrow(
            lambda batches: _batch_spans(find_spans(batches)), _SPANS_SCHEMA
        )
    )
    cached_automaton.release()
    return spans_df


@stored_result
def _find_spans_against_reference(
    texts: DataFrame, reference: DataFrame, min_words: int, broadcast_words: int
) -> DataFrame:
    passages_df = reference.select("text").mapInArrow(
        partial(_split_reference_passages, min_words=min_words), "words binary"
    )
    passages_df = materialize(passages_df.distinct())
    total_words = (passages_df.agg(F.sum(F.length("words"))).first()[0] or 8) // 8
    num_shards = -(-total_words // max(broadcast_words, _PASSAGE_WINDOWS))
    shards = (
        passages_df.where(F.pmod(F.xxhash64("words"), F.lit(num_shards)) == shard_id)
        for shard_id in range(num_shards)
    )
    return _group_spans_by_document(
        reduce(
            DataFrame.union,
            (_find_spans_in_shard(texts, shard_df, min_words) for shard_df in shards),
        )
    )


def _remove_spans(texts: pa.Array, starts: Lists, stops: Lists) -> pa.StructArray:
    words = Words.of(texts)
    offsets = words.bounds[starts.owners]
    total_words = len(words.starts)
    start_counts, stop_counts = (
        np.bincount(offsets + positions.values, minlength=total_words + 1)
        for positions in (starts, stops)
    )
    is_removed = Lists(np.cumsum(start_counts - stop_counts)[:-1] > 0, words.bounds)

    run_offsets = find_run_offsets(is_removed.values, is_removed.owners)
    run_starts = run_offsets[:-1]
    run_stops = run_offsets[1:]
    runs_by_text = Lists(
        np.arange(len(run_starts)), np.searchsorted(run_starts, words.bounds)
    )
    retained_runs = runs_by_text.where(~is_removed.values[run_starts])
    removed_runs = runs_by_text.where(is_removed.values[run_starts])
    retained_passages = pa.array(
        words.passages(
            run_starts[retained_runs.values], run_stops[retained_runs.values] - 1
        ),
        pa.binary(),
    )
    deduped_texts = pc.binary_join(
        Lists(retained_passages, retained_runs.bounds).to_arrow(), b" "
    ).view(pa.string())
    span_bounds = [
        positions[removed_runs.values] - words.bounds[removed_runs.owners]
        for positions in (run_starts, run_stops)
    ]
    columns = {
        "text": pc.if_else(
            removed_runs.sizes > 0, deduped_texts, texts.cast(pa.string())
        ),
        "n_words": is_removed.sizes,
        "n_removed": Lists(span_bounds[1] - span_bounds[0], removed_runs.bounds).sums(),
        "removed_spans": Lists(
            pa.StructArray.from_arrays(span_bounds, ["start", "stop"]),
            removed_runs.bounds,
        ).to_arrow(),
    }
    return pa.record_batch(columns).to_struct_array()


def _remove_spans_in_chunks(
    texts: pa.Array, starts: pa.Array, stops: pa.Array
) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans(
                texts[row_slice],
                Lists.from_arrow(starts[row_slice]),
                Lists.from_arrow(stops[row_slice]),
            )
            for row_slice in iter_text_slices(texts)
        ]
    )


def remove_repeated_spans(
    docs_df: DataFrame,
    reference: DataFrame | None = None,
    *,
    min_words: int = 50,
    broadcast_words: int = 100_000,
) -> DataFrame:
    """Remove every span of at least `min_words` consecutive words that also appears in a `text` of `reference`.

    Without a reference, a span is removed if it appears anywhere else in `docs_df`, even in the same document. All
    occurrences are removed, including the first. Words are compared by fingerprint without normalization, and matches
    are computed on the original input. `broadcast_words` limits the size of the automata broadcast at one time and
    does not affect the result. With a reference, the documents are scanned once per `broadcast_words` reference words.

    Returns all input rows and columns with the deduplicated `text`, `n_words` (before removal), `n_removed` and
    `removed_spans` (maximal spans as 0-based word offsets, stop exclusive). Input columns with those names are
    overwritten. Retained passages keep their internal whitespace and are joined by a single space. Texts with nothing
    to remove, such as null, empty or short ones, are unchanged. Ids are not used for matching and may be null, and
    duplicate rows match each other. Texts are never truncated, and empty input gives an empty result.
    """
    if min_words < 1:
        raise InvalidArgument("a span needs at least one word")
    numbered_df = numbered(docs_df)
    texts = numbered_df.select("row", "doc.text")
    if reference is None:
        spans_df = _find_spans_within_corpus(texts, min_words, broadcast_words)
    else:
        spans_df = _find_spans_against_reference(
            texts, reference, min_words, broadcast_words
        )
    joined_df = join_with_prefilter(numbered_df, spans_df, "left")
    deduped_df = joined_df.withColumn(
        "cut",
        F.arrow_udf(_remove_spans_in_chunks, _DEDUP_RESULT_SCHEMA)(
            "doc.text", "starts", "stops"
        ),
    )
    return unwrap_numbered_rows(
        deduped_df,
        **{
            name: F.col("cut")[name] for name in deduped_df.schema["cut"].dataType.names
        },
    )

"""Corpus-wide removal of near-duplicate lines, using an exact Jaccard similarity join on their word sets.

Lines with identical word sets are collapsed for the join, so boilerplate costs no more than any other line.
`prefix_filter` generates candidates from each line's rarest words, and only those lines are fetched for `verification`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.llm.arrays import concat_ranges
from hooplake.llm.counters import get_counter_index, count_hashed_features
from hooplake.llm.prefix_filter import (
    OrderedSets,
    JaccardThreshold,
    find_candidate_groups,
    quantize_frequency,
    to_jaccard_threshold,
)
from hooplake.llm.sparse_join import join_with_prefilter
from hooplake.llm.staging import numbered, stored_result, unwrap_numbered_rows
from hooplake.llm.tasks import WorkerCachedObject, iter_text_chunks
from hooplake.llm.verification import PairSearchMode, find_similar_pairs
from hooplake.llm.words import lowered_words
from hooplake.operators.columns import with_computed_column
from hooplake.scratch import materialize

# Hash collisions inflate word frequencies. This only affects performance, since any token order gives the same result.
_COUNTER_BITS = 22
_POSTING_CHUNK_BYTES = 4 << 20


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each line's position (`row`, `line`) with the `id` and `size` of its word set."""
    for chunk in iter_text_chunks(batches):
        lines = pc.split_pattern(chunk["text"].fill_null(""), "\n")
        line_counts = lines.value_lengths().to_numpy()
        sets = OrderedSets.of(lowered_words(lines.flatten()))
        rows = np.repeat(chunk["row"].to_numpy(), line_counts)
        yield pa.record_batch(
            {
                "row": rows,
                "line": concat_ranges(0, line_counts),
                "id": sets.ids,
                "size": sets.sizes,
            }
        )


def _build_ordered_sets(
    lines: pa.Array, frequency_levels: WorkerCachedObject
) -> OrderedSets:
    words = lowered_words(lines)
    return OrderedSets.of(
        words, frequency_levels.value[get_counter_index(words.values, _COUNTER_BITS)]
    )


def _fetch_line_sets(
    texts: DataFrame, positions: DataFrame, frequency_levels: WorkerCachedObject
) -> DataFrame:
    """Return the ordered word sets of the lines at `positions`."""

    def build_set_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = _build_ordered_sets(chunk["text"], frequency_levels).to_arrow()
            yield sets.append_column("row", chunk["row"]).append_column(
                "line", chunk["line"]
            )

    requested_lines = materialize(
        positions.groupBy("row").agg(F.collect_list("line").alias("wanted"))
    )
    split_texts = join_with_prefilter(texts, requested_lines, "inner").withColumn(
        "lines", F.split("text", "\n")
    )
    lines = split_texts.select("row", "lines", F.explode("wanted").alias("line"))
    lines = lines.select(
        "row", "line", F.get("lines", F.col("line").cast("int")).alias("text")
    )
    return lines.mapInArrow(
        build_set_batches, "id long, size long, tokens binary, row long, line long"
    )


@stored_result
def _find_repeated_lines(
    texts: DataFrame, threshold: JaccardThreshold, min_words: int
) -> DataFrame:
    """Return each `row` that has lines to remove, with their indices in `removed`."""
    levels = quantize_frequency(
        count_hashed_features(
            texts, lambda text: lowered_words(text).values, _COUNTER_BITS
        )
    )
    frequency_levels = WorkerCachedObject(texts.sparkSession, lambda: levels)

    def extract_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[OrderedSets]:
        for chunk in iter_text_chunks(batches, _POSTING_CHUNK_BYTES):
            yield _build_ordered_sets(
                pc.split_pattern(chunk["text"], "\n").flatten(), frequency_levels
            )

    positions = texts.mapInArrow(
        _places, "row long, line long, id long, size long"
    ).where(F.col("size") >= min_words)
    positions = materialize(positions)
    position = F.struct("row", "line")
    first_seen = materialize(
        positions.groupBy("id").agg(
            F.min(position).alias("first"), F.count("*").alias("copies")
        )
    )
    duplicates = join_with_prefilter(
        positions, first_seen.where("copies > 1"), "inner", "id"
    ).where(position != F.col("first"))

    groups = materialize(
        find_candidate_groups(
            texts, extract_sets, threshold, positions.agg(F.sum("size")).first()[0] or 0
        )
    )
    sets = materialize(
        _fetch_line_sets(
            texts,
            join_with_prefilter(first_seen, groups, "semi", "id").select("first.*"),
            frequency_levels,
        )
    )
    pairs = find_similar_pairs(
        groups, sets, threshold, PairSearchMode.EARLIER_MATCH, order=["row", "line"]
    )
    removed = duplicates.select("row", "line").union(
        sets.select("id", "row", "line").join(pairs, "id", "semi").drop("id")
    )
    return removed.groupBy("row").agg(
        F.sort_array(F.collect_list(F.col("line").cast("int"))).alias("removed")
    )


def remove_repeated_lines(
    docs: DataFrame, *, similarity: float = 0.8, min_words: int = 1
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least `similarity` with that of an earlier line.

    Lines are split on line feeds and ordered by `doc_id`, then by position. Matching runs against the original input,
    so the earlier line may itself be removed. Words are lowercased (A-Z only) and compared by fingerprint. Lines with
    fewer than `min_words` distinct words, such as blank lines, are excluded from matching.

    Returns all input rows and columns, with the deduplicated `text`, the original line count `n_lines`, and the
    zero-based indices `removed_lines`. Input columns with those names are overwritten. A null text stays null and has
    no lines, and a text with every line removed becomes empty. Rows with a null or duplicate ID are treated as separate
    documents in `staging.numbered` order, so one of two identical rows keeps its lines. Lines are never truncated for
    comparison, and empty input gives an empty result.
    """
    rows = numbered(docs)
    duplicates = _find_repeated_lines(
        rows.select("row", "doc.text"),
        to_jaccard_threshold(similarity),
        max(min_words, 1),
    )
    split_docs = with_computed_column(
        join_with_prefilter(rows, duplicates, "left"),
        "lines",
        F.split("doc.text", "\n"),
    )
    n_lines = F.coalesce(F.array_size("lines"), F.lit(0))
    kept_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), n_lines - 1), "removed"),
        lambda i: F.get("lines", i),
    )
    return unwrap_numbered_rows(
        split_docs,
        text=F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(
            F.array_join(kept_lines, "\n")
        ),
        n_lines=n_lines.cast("long"),
        removed_lines=F.coalesce("removed", F.array()),
    )

"""Find near-duplicate documents with an exact Jaccard similarity join on word n-grams.

A document's shingle set is its distinct word n-grams, with A-Z lowercased; text shorter than `n` words forms a single
shingle. N-grams are compared by fingerprint and ordered by corpus-wide document frequency. Identical sets are
deduplicated before the join. `prefix_filter` generates the candidates and `verification` checks them.

In all functions here, null or empty text has an empty set and matches nothing, including other null or empty text.
Rows with null or duplicate IDs are separate documents, ordered as in `staging.numbered`. The similarity threshold is
inclusive. Text is never truncated, and empty input produces an empty result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.errors import InvalidArgument
from hooplake.llm.arrays import Lists, slice_by_budget
from hooplake.llm.blocks import Block, AggregationSpec, map_with_totals
from hooplake.llm.prefix_filter import (
    OrderedSets,
    JaccardThreshold,
    find_candidate_groups,
    quantize_frequency,
    to_jaccard_threshold,
)
from hooplake.llm.sparse_join import join_with_prefilter
from hooplake.llm.staging import numbered, stored_result, unwrap_numbered_rows
from hooplake.llm.verification import PairSearchMode, find_similar_pairs
from hooplake.llm.words import lowered_words, ngrams
from hooplake.operators.graph import connected_components
from hooplake.operators.joins import lookup_join
from hooplake.scratch import materialize

_TOKENS_PER_BATCH = 1 << 19


def _build_shingle_sets(texts: pa.Array, n: int) -> Lists:
    return ngrams(lowered_words(texts), n, short_as_one=True).distinct()


def _get_doc_frequency_entries(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return block.fingerprints.values, np.ones_like(block.fingerprints.values)


def _order_by_frequency(
    block: Block, totals: Iterator[np.ndarray], threshold: JaccardThreshold
) -> pa.Table:
    """Order tokens by document frequency. Sets with no shared n-gram in their prefix (most) are emitted without tokens."""
    sets = OrderedSets.of(block.fingerprints, quantize_frequency(next(totals)))
    may_match = np.repeat(sets.prefix_sizes(threshold) > 0, sets.tokens.sizes)
    pruned_sets = OrderedSets(
        block.rows["row"].to_numpy(), sets.sizes, sets.tokens.where(may_match)
    )
    return pa.table(
        pruned_sets.to_arrow().append_column("doc_id", block.rows["doc_id"])
    )


def _read_ordered_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[OrderedSets]:
    for batch in batches:
        for row_slice in slice_by_budget(batch["size"].to_numpy(), _TOKENS_PER_BATCH):
            yield OrderedSets.from_arrow(batch[row_slice])


def _similarity_self_join(
    rows: DataFrame, n: int, similarity: float, mode: PairSearchMode
) -> tuple[DataFrame, DataFrame]:
    """Return a mapping from rows to their representatives, and the similar pairs of representatives.

    The mapping has `row`, `doc_id`, `size` and `first`, the earliest row with an identical shingle set.
    """
    if n < 1:
        raise InvalidArgument("an n-gram needs at least one word")
    threshold = to_jaccard_threshold(similarity)
    sets = map_with_totals(
        rows.select(
            "row", F.col("doc.doc_id").cast("long").alias("doc_id"), "doc.text"
        ),
        partial(_build_shingle_sets, n=n),
        [AggregationSpec(_get_doc_frequency_entries)],
        partial(_order_by_frequency, threshold=threshold),
        "id long, size long, tokens binary, doc_id long",
    )
    # A set containing an n-gram unique to its document has no exact duplicate, regardless of its other tokens.
    all_shared = (F.length("tokens") == 8 * F.col("size")) & (F.col("size") > 0)
    dedup_key = F.when(all_shared, F.md5("tokens")).otherwise(
        F.col("id").cast("string")
    )
    sets = materialize(sets.withColumn("content", dedup_key))
    distinct_sets = sets.where(F.length("tokens") > 0).groupBy("content", "size")
    distinct_sets = materialize(
        distinct_sets.agg(
            F.min("id").alias("id"), F.any_value("tokens").alias("tokens")
        )
    )

    total_size = distinct_sets.agg(F.sum("size")).first()[0] or 0
    candidate_groups = materialize(
        find_candidate_groups(
            distinct_sets.drop("content"), _read_ordered_sets, threshold, total_size
        )
    )
    pairs = find_similar_pairs(
        candidate_groups, distinct_sets.drop("content"), threshold, mode
    )
    members = lookup_join(
        sets, distinct_sets.select("content", F.col("id").alias("first")), "content"
    )
    return (
        members.select(
            F.col("id").alias("row"),
            "doc_id",
            "size",
            F.coalesce("first", "id").alias("first"),
        ),
        pairs,
    )


def _with_doc_id(
    rows: DataFrame, members: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    """Look up the `doc_id` for the row number in `join_key` and add it as `output_col`."""
    return lookup_join(
        rows,
        members.select(F.col("row").alias(join_key), F.col("doc_id").alias(output_col)),
        join_key,
    )


@stored_result
def _find_components(rows: DataFrame, n: int, similarity: float) -> DataFrame:
    members, pairs = _similarity_self_join(
        rows, n, similarity, PairSearchMode.CONNECTIONS
    )
    components = connected_components(
        pairs.select(F.col("id").alias("a"), F.col("partner").alias("b"))
    )
    members = lookup_join(
        members, components.withColumnRenamed("node", "first"), "first"
    )
    return members.select(
        "row", "doc_id", "size", F.coalesce("component", "first").alias("component")
    )


def find_jaccard_components(
    docs: DataFrame, *, n: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest ID in its connected component) per input row.

    Large clusters of near-duplicates are connected without an all-pairs comparison. Other columns are ignored.
    """
    members = _find_components(numbered(docs.select("doc_id", "text")), n, similarity)
    members_with_ids = _with_doc_id(members, members, "component", "component_id")
    return members_with_ids.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, n: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ID in each component (see `find_jaccard_components`), preserving all columns."""
    rows = numbered(docs)
    duplicates = (
        _find_components(rows, n, similarity).where("row != component").select("row")
    )
    return unwrap_numbered_rows(join_with_prefilter(rows, duplicates, "anti"))


@stored_result
def jaccard_links(docs: DataFrame, *, n: int = 5, similarity: float = 0.8) -> DataFrame:
    """Return similar pairs as (`doc_id`, `earlier_id`, `similarity`), without expanding exact duplicates pairwise.

    Among documents with identical sets, the one with the smallest ID is the representative; the others link only to
    it, with similarity 1. Each similar pair of distinct sets produces one row. Other columns are ignored.
    """
    members, pairs = _similarity_self_join(
        numbered(docs.select("doc_id", "text")), n, similarity, PairSearchMode.ALL_PAIRS
    )
    members = materialize(members)
    links = pairs.union(
        members.where("row != first").select("row", "first", F.lit(1.0))
    )
    links_with_ids = _with_doc_id(
        _with_doc_id(links, members, "id", "doc_id"), members, "partner", "earlier_id"
    )
    return links_with_ids.select("doc_id", "earlier_id", "similarity")

"""Score documents with an n-gram language model using stupid backoff (Brants et al., 2007).

The count tables hold every n-gram of the training text, unpruned. They are hash-partitioned by n-gram and joined
to the documents' exploded n-grams by `blocks.map_with_totals`; they are never broadcast or collected.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.errors import InvalidArgument
from hooplake.llm.arrays import Lists, mix64, concat_ranges
from hooplake.llm.blocks import Block, AggregationSpec, map_with_totals
from hooplake.llm.staging import stored_result
from hooplake.llm.words import lowered_words, ngrams

_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backed_off long, n_unknown long, log10_score double"
)
_EMPTY_NGRAM = np.uint64(0)


def _get_training_mask(block: Block, doc_values: Lists) -> np.ndarray:
    """Return 1 for each value from a training document and 0 otherwise."""
    return np.repeat(
        block.rows["trains"].to_numpy(zero_copy_only=False).astype(np.uint64),
        doc_values.sizes,
    )


def _get_ngram_entries(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram keys and count increments. The last entry is the empty n-gram, which counts training words."""
    doc_ngrams = ngrams(block.fingerprints, n)
    training_word_count = _get_training_mask(block, block.fingerprints).sum()
    return np.append(doc_ngrams.values, _EMPTY_NGRAM), np.append(
        _get_training_mask(block, doc_ngrams), training_word_count
    )


def _count_within_document(block: Block, n: int) -> np.ndarray:
    """Return, for each n-gram, its own document's contribution to the training count."""
    doc_ngrams = ngrams(block.fingerprints, n)
    doc_ngram_keys = doc_ngrams.values + np.repeat(
        mix64(np.arange(len(doc_ngrams.sizes), dtype=np.uint64)), doc_ngrams.sizes
    )
    _, inverse, counts = np.unique(
        doc_ngram_keys, return_inverse=True, return_counts=True
    )
    return counts.view(np.uint64)[inverse] * _get_training_mask(block, doc_ngrams)


def _score_block(
    block: Block, totals: Iterator[np.ndarray], discount: float
) -> pa.Table:
    words = block.fingerprints
    word_positions = concat_ranges(0, words.sizes)
    backed_off = np.zeros(len(word_positions), bool)
    unknown = np.ones(len(word_positions), bool)
    # For each word, `counts` counts the n-gram ending at it and `context_counts` the preceding (n - 1)-gram.
    for n, corpus_counts in enumerate(totals, 1):
        if n == 1:
            context_counts = float(corpus_counts[-1]) - np.repeat(
                words.sizes, words.sizes
            ) * _get_training_mask(block, words)
            scores = 1 / (context_counts + 1)
        has_context = word_positions >= n - 1
        counts = np.zeros(len(scores))
        counts[has_context] = corpus_counts[:-1] - _count_within_document(block, n)
        seen = counts > 0
        np.divide(counts, context_counts, out=scores, where=seen & (context_counts > 0))
        scores[has_context & ~seen] *= discount
        backed_off |= has_context & ~seen
        unknown &= ~seen
        context_counts = np.roll(counts, 1)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return Lists(values, words.bounds).sums()

    columns = {
        "doc_id": block.rows["doc_id"],
        "n_words": words.sizes,
        "n_backed_off": sum_by_document(backed_off.astype(np.int64)),
        "n_unknown": sum_by_document(unknown.astype(np.int64)),
        "log10_score": sum_by_document(np.log10(scores)),
    }
    return pa.table(columns).filter(block.rows["scored"])


def _with_role_flags(docs: DataFrame, *, trains: bool, scored: bool) -> DataFrame:
    doc_id = (F.col("doc_id") if scored else F.lit(None)).cast("long")
    return docs.select(
        doc_id.alias("doc_id"),
        "text",
        F.lit(trains).alias("trains"),
        F.lit(scored).alias("scored"),
    )


@stored_result
def backoff_scores(
    docs: DataFrame,
    training: DataFrame | None = None,
    *,
    order: int = 3,
    discount: float = 0.4
) -> DataFrame:
    """Score each document with an n-gram model trained on the `text` column of `training`.

    Without `training`, each document is scored against all the others (leave-one-out). A word's score is the relative
    frequency of the longest seen n-gram ending with it, multiplied by `discount` for each longer unseen one. An
    out-of-vocabulary word backs off once more, to 1 / (training word count + 1). Only A-Z is lowercased, and n-grams
    do not cross document boundaries.

    Returns one row per input row: `doc_id`, `n_words`, `n_backed_off`, `n_unknown`, `log10_score` (summed over the
    words) and `perplexity`. Null or empty text scores 0 and has a null perplexity. Duplicate rows are separate
    documents, so they contribute to each other's leave-one-out counts. Null IDs are preserved and other columns are
    ignored. Text is never truncated, and empty input produces an empty result.
    """
    if order < 1 or not 0 < discount <= 1:
        raise InvalidArgument(
            "the order must be positive, and the discount above 0 and at most 1"
        )
    corpus = _with_role_flags(docs, trains=training is None, scored=True)
    if training is not None:
        corpus = corpus.union(_with_role_flags(training, trains=True, scored=False))
    count_specs = [
        AggregationSpec(partial(_get_ngram_entries, n=n)) for n in range(1, order + 1)
    ]
    scores = map_with_totals(
        corpus,
        lowered_words,
        count_specs,
        partial(_score_block, discount=discount),
        _SCORES_SCHEMA,
    )
    return scores.withColumn(
        "perplexity", F.exp(-math.log(10) * F.try_divide("log10_score", "n_words"))
    )

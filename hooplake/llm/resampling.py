"""Select documents similar to a trusted target corpus using importance resampling (Xie et al., 2023).

Two generative models over hashed unigrams and bigrams are fitted, one on the target and one on the raw corpus. A
document's importance weight is its likelihood ratio under the two. Adding Gumbel noise to the log weights and taking
the top k samples k documents without replacement, each in proportion to its weight.

Case and punctuation are preserved because all-caps and symbol-heavy text are signals of low quality.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.errors import InvalidArgument
from hooplake.llm.arrays import Lists
from hooplake.llm.counters import get_counter_index, count_hashed_features
from hooplake.llm.tasks import WorkerCachedObject, iter_text_slices
from hooplake.llm.words import Words, ngrams
from hooplake.scratch import materialize

BUCKET_BITS = 18
# The method assumes equal-length examples, so each document's log weight is normalized to this many features.
EXAMPLE_FEATURES = 512
_KEY_STEPS_PER_UNIT = 2.0**40
_DIGIT_BITS = 14


def _extract_features(texts: pa.Array) -> tuple[Lists, Lists]:
    unigrams = Words.of(texts).fingerprints()
    return unigrams, ngrams(unigrams, 2)


def _count_features(texts_df: DataFrame) -> np.ndarray:
    return count_hashed_features(
        texts_df,
        lambda text: np.concatenate(
            [features.values for features in _extract_features(text)]
        ),
        BUCKET_BITS,
    )


def _compute_log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Return the per-bucket log ratio of the target model to the raw model.

    Raw counts are scaled to the target's total before add-one smoothing. This smooths both models equally, so rare
    buckets that a small target is unlikely to contain have a negligible effect.
    """
    return np.log1p(target) - np.log1p(raw * (target.sum() / max(raw.sum(), 1)))


def _compute_log_weights(texts: pa.Array, log_ratios: np.ndarray) -> pa.Array:
    feature_sets = _extract_features(texts)
    log_ratio_sums = sum(
        Lists(
            log_ratios[get_counter_index(features.values, BUCKET_BITS)], features.bounds
        ).sums()
        for features in feature_sets
    )
    feature_counts = sum(features.sizes for features in feature_sets)
    return pa.array(
        EXAMPLE_FEATURES * log_ratio_sums / np.maximum(feature_counts, 1),
        mask=feature_counts == 0,
    )


def _key(log_weight: Column, gumbel: Column) -> Column:
    return F.floor((log_weight + gumbel) * _KEY_STEPS_PER_UNIT)


def _find_top_k_threshold(df: DataFrame, column: str, k: int) -> int:
    """Return an inclusive threshold that selects the `k` largest values of an integer column, plus any ties.

    Uses radix selection on pre-aggregated counts, which avoids a global sort and collects at most 16,384 rows per pass.
    """
    for shift in range(4 * _DIGIT_BITS, -1, -_DIGIT_BITS):
        prefix = F.shiftright(column, shift)
        for value, count in sorted(df.groupBy(prefix).count().collect(), reverse=True):
            if count >= k:
                break
            k -= count
        if count == k:
            break
        df = df.where(prefix == value)
    return value << shift


class ImportanceSample:
    """An importance-weighted sample of `fraction` of the documents that contain words, with the count rounded up.

    The models are fitted on the `text` of every row in `docs_df` and `target`. An empty target gives equal weights.
    Null or empty texts have a null weight and are never sampled. The noise is derived from `seed`, the id and the
    text, so sampling is deterministic and ids may be null. Duplicate rows are kept or dropped together, so the sample
    can exceed `fraction`. Texts are never truncated, other columns are ignored, and empty input gives an empty sample.
    """

    def __init__(
        self, docs_df: DataFrame, target: DataFrame, fraction: float, seed: int = 0
    ):
        if not 0 <= fraction <= 1:
            raise InvalidArgument("the share to keep must be from 0 to 1")
        log_ratios = _compute_log_ratios(
            _count_features(target), _count_features(docs_df)
        )
        model = WorkerCachedObject(docs_df.sparkSession, lambda: log_ratios)

        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _compute_log_weights(texts[row_slice], model.value)
                    for row_slice in iter_text_slices(texts)
                ]
            )

        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
        ) / 2.0**52
        gumbel = -F.log(-F.log(uniform))
        self._docs = docs_df
        self._key = _key(score_texts("text"), gumbel)
        scored_df = docs_df.select(
            "doc_id", score_texts("text").alias("log_weight"), gumbel.alias("gumbel")
        )
        self._weighed = materialize(scored_df).withColumn(
            "key", _key(F.col("log_weight"), F.col("gumbel"))
        )
        eligible_df = self._weighed.where("key IS NOT NULL")
        k = math.ceil(round(fraction * eligible_df.count(), 6))
        self._least_key = _find_top_k_threshold(eligible_df, "key", k) if k else None

    def _is_drawn(self, key: Column) -> Column:
        return F.coalesce(key >= F.lit(self._least_key), F.lit(False))

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `log_weight` and a `keep` flag for each input row."""
        return self._weighed.select(
            "doc_id", "log_weight", self._is_drawn(F.col("key")).alias("keep")
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all columns. Weights are recomputed, which is cheaper than shuffling text."""
        return self._docs.where(self._is_drawn(self._key))


def sample_like_labelled(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    max_target_docs: int = 200_000,
    seed: int = 0,
) -> ImportanceSample:
    """Sample documents similar to those labelled high quality, at the high-quality rate among labelled documents.

    `labels_df` has a `doc_id` and 0/1 `quality` and `toxic` columns. The target is the documents with quality 1 that
    aren't marked toxic, deterministically sampled down to `max_target_docs` to bound the broadcast of their ids. Null
    quality values and labels with no matching document are ignored. If a document has several labels, the worst one
    applies. With no labels, every document that contains words is kept.
    """
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    doc_labels_df = materialize(
        doc_labels_df.join(docs_df.select("doc_id").distinct(), "doc_id")
    )
    high_quality_rate = doc_labels_df.agg(
        F.avg((F.col("quality") == 1).cast("int"))
    ).first()[0]
    eligible_ids_df = doc_labels_df.where(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    ).select("doc_id")
    target_ids_df = eligible_ids_df.orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    ).limit(max_target_docs)
    target_df = docs_df.select("doc_id", "text").join(
        F.broadcast(target_ids_df), "doc_id", "semi"
    )
    return ImportanceSample(
        docs_df, target_df, 1 if high_quality_rate is None else high_quality_rate, seed
    )

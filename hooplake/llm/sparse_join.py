"""Join a large or wide DataFrame to a materialized lookup table that matches only some of its rows.

Rows rejected by a Bloom filter skip the shuffle, and the rest use a shuffle hash join to avoid a sort. The lookup
table grows with the corpus, so it is not broadcast, and the query plan is the same at any scale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.scratch import materialize

# 16 MB. The filter is skipped when there are more keys than bits, since most rows would pass it.
MAX_FILTER_WORDS = 1 << 21
_FILTER_BITS_PER_KEY = 32


def might_contain(lookup_df: DataFrame, key: str = "row") -> Column:
    """Return a Bloom filter predicate that is true for every `key` in `lookup_df`. False positives are possible."""
    num_keys = lookup_df.count()
    if num_keys > 64 * MAX_FILTER_WORDS:
        return F.lit(True)
    num_words = min(num_keys * _FILTER_BITS_PER_KEY // 64 + 1, MAX_FILTER_WORDS)
    word_idx = F.pmod(F.xxhash64(key), F.lit(num_words)).cast("int")
    bit_mask = F.expr(f"shiftleft(1L, hash({key}))")
    zero_words_df = lookup_df.sparkSession.range(num_words).select("id", F.lit(0))
    bits_df = lookup_df.select(word_idx.alias("word"), bit_mask.alias("bits")).union(
        zero_words_df
    )
    words_df = bits_df.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bitmap_df = materialize(
        words_df.agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                "words"
            )
        )
    )
    return F.coalesce(
        F.get(bitmap_df.scalar(), word_idx).bitwiseAND(bit_mask) != 0, F.lit(True)
    )


def join_with_prefilter(
    df: DataFrame, lookup_df: DataFrame, how: str, key: str = "row"
) -> DataFrame:
    """Run an `inner`, `semi`, `left` or `anti` join. The last two rescan `df` for the rows that skip the shuffle."""
    may_match = might_contain(lookup_df, key)
    joined_df = df.where(may_match).join(lookup_df.hint("shuffle_hash"), key, how)
    return (
        joined_df.unionByName(df.where(~may_match), allowMissingColumns=True)
        if how in ("left", "anti")
        else joined_df
    )

"""Bloom filter pre-filtering that keeps rows with no possible match out of a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.scratch import materialize

# Maximum number of 64-bit words in the broadcast Bloom filter. At 10 million keys it still rejects about 90% of non-matches.
MASK_WORDS = 1 << 20


def _word(fingerprint: Column) -> Column:
    return F.pmod(fingerprint, F.lit(MASK_WORDS))


def _bits(fingerprint: Column) -> Column:
    bit_positions = (
        F.shiftright(fingerprint, shift).bitwiseAND(63).cast("int")
        for shift in (40, 50)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return first_bit.bitwiseOR(second_bit)


def _split_by_fingerprint(
    df: DataFrame, fingerprint: Column, sought: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches, using a Bloom filter of the only column of `sought`."""
    bloom_filter = sought.groupBy(_word(sought[0]).alias("_word")).agg(
        F.bit_or(_bits(sought[0])).alias("_bits")
    )
    joined = df.join(
        F.broadcast(bloom_filter), _word(fingerprint) == F.col("_word"), "left"
    )
    might_match = (
        F.col("_bits").bitwiseAND(_bits(fingerprint)).eqNullSafe(_bits(fingerprint))
    )
    return joined.where(might_match).drop("_word", "_bits"), joined.where(
        ~might_match
    ).drop("_word", "_bits")


def split_candidate_matches(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `other_df` on `keys` and rows that definitely do not.

    Matching is null-safe. If the key types differ, so do their hashes, and every row is returned as a candidate.
    Verify candidates with an inner or left join: Spark would push a semi or anti join below the Bloom filter.
    """
    if df.select(*keys).dtypes != other_df.select(*keys).dtypes:
        return df, df.limit(0)
    return _split_by_fingerprint(
        df, F.xxhash64(*keys), other_df.select(F.xxhash64(*keys).alias("fingerprint"))
    )


def split_candidate_duplicates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible duplicates and rows that are definitely unique. Only hashes are shuffled."""
    fingerprint = F.xxhash64(*df.columns)
    hash_counts = df.groupBy(fingerprint.alias("fingerprint")).count()
    return _split_by_fingerprint(
        df,
        fingerprint,
        materialize(hash_counts.where("count > 1").select("fingerprint")),
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate exactly like `df.distinct()`, shuffling far less when rows are wide and duplicates are rare."""
    candidates, unique_rows = split_candidate_duplicates(df)
    return unique_rows.union(candidates.distinct())

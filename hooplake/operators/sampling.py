"""Deterministic stratified sampling of a fixed number of rows per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hooplake.operators.joins import lookup_join
from hooplake.scratch import materialize

# Initial oversampling factor: the first pass ranks about `FIRST_CUT * (size + 50)` candidates per group.
FIRST_CUT = 2.0
_HASH_COLUMNS = ("_high", "_low")


def _exponential_gap(copy: Column) -> Column:
    """Return the priority gap between consecutive duplicates: exponential, with rate equal to the copies remaining."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64("_high", copy.cast("bigint")), 12) + 0.5
    ) / 2.0**52
    return -F.ln(uniform) / (F.col("_copies") - copy + 1)


def _select_sample_hashes(
    hash_counts: DataFrame, key: str, size: int, num_candidates: float
) -> DataFrame:
    """Rank about `num_candidates` rows per group by priority and return the sampled hashes with their counts."""
    priority_cdf = -F.expm1(-F.col("_ticket"))
    is_candidate = priority_cdf * F.col("_group_rows") <= num_candidates
    priority = F.sum(_exponential_gap(F.col("_copy"))).over(
        Window.partitionBy(key, *_HASH_COLUMNS).orderBy("_copy")
    )
    rank = F.row_number().over(
        Window.partitionBy(key).orderBy("_ticket", *_HASH_COLUMNS)
    )
    return (
        hash_counts.withColumn("_ticket", _exponential_gap(F.lit(1)))
        .where(is_candidate)
        .withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), F.least("_copies", F.lit(size))))
        )
        .withColumn("_ticket", priority)
        .where(is_candidate)
        .withColumn("_place", rank)
        .where(F.col("_place") <= size)
        .groupBy(*_HASH_COLUMNS, "_group_rows")
        .agg(F.count("*").alias("_drawn"))
    )


def _collect_sum(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def sample_per_group(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample `size` rows per group without replacement (all rows of smaller groups) and add a `weight` column.

    Every row, including each duplicate, gets an independent exponential priority (`_ticket`), and the lowest
    values are selected. Priorities are derived from content hashes, so the sample depends on the data and seed
    but not on partitioning or task retries. Duplicates get their priorities in ascending order (Renyi's
    representation of order statistics), so a row with a billion copies costs no more than one with `size`.

    Selection shuffles only the group key and a 128-bit row hash; the sampled rows are joined back afterwards.
    Values above a threshold are filtered out before ranking, and the threshold is raised until every group
    has enough rows.
    """
    columns = df.columns
    # xxhash64 skips nulls, so hash each column's null indicator too.
    hash_inputs = (F.lit(seed), *columns, *map(F.isnull, columns))
    hashed_df = df.withColumns(
        {
            hash_col: F.xxhash64(F.lit(hash_col), *hash_inputs)
            for hash_col in _HASH_COLUMNS
        }
    )
    group_sizes = materialize(df.groupBy(key).agg(F.count("*").alias("_group_rows")))
    duplicate_counts = hashed_df.groupBy(key, *_HASH_COLUMNS).agg(
        F.count("*").alias("_copies")
    )
    hash_counts = lookup_join(
        duplicate_counts, group_sizes, key, "inner", match_nulls=True
    )

    group_sample_size = F.least("_group_rows", F.lit(size))
    num_candidates = FIRST_CUT * (size + 50)
    target_count = _collect_sum(group_sizes, group_sample_size)
    while (
        _collect_sum(
            sampled_hashes := materialize(
                _select_sample_hashes(hash_counts, key, size, num_candidates)
            ),
            F.col("_drawn"),
        )
        < target_count
    ):
        if num_candidates > 2**63:
            raise RuntimeError("the rows changed while they were being sampled")
        num_candidates *= 16

    distinct_sample_df = lookup_join(
        hashed_df, sampled_hashes, _HASH_COLUMNS, "inner"
    ).distinct()
    sample_df = distinct_sample_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_drawn"))
    )
    return sample_df.select(
        *columns, (F.col("_group_rows") / group_sample_size).alias("weight")
    )

"""Skewed key detection, salting and balanced repartitioning."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.operators.joins import lookup_join
from hooplake.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.hooplake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
MAX_SKEWED_KEYS = 50_000
IN_MEMORY_ROWS = 500_000

# With a single partition, a downstream join would trigger another shuffle.
MIN_PARTITIONS = 2

# A key that doesn't cause a straggler may stay in one task with up to this multiple of the group row limit.
_TOLERANCE = 20


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered skewed."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_partition_count(
    spark: SparkSession, rows: int, min_rows: int, max_rows: int
) -> int:
    """Return a partition count that keeps partitions within `max_rows` and uses every core that can get `min_rows`."""
    return max(
        1,
        -(-rows // max_rows),
        min(spark.sparkContext.defaultParallelism, rows // min_rows),
    )


def memory_bounded_partition_count(rows: DataFrame) -> int:
    """Return a partition count that lets each task sort or hash its share of `rows` in memory.

    Spark sizes partitions by compressed bytes, which greatly underestimates the memory needed for repetitive rows.
    """
    return max(
        MIN_PARTITIONS,
        compute_partition_count(
            rows.sparkSession, rows.count(), IN_MEMORY_ROWS // 20, IN_MEMORY_ROWS
        ),
    )


def _collect_largest_groups(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> pa.Table:
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("group_rows"))
    return (
        key_counts.where(F.col("group_rows") > limit)
        .orderBy(F.desc("group_rows"))
        .limit(MAX_SKEWED_KEYS)
        .toArrow()
    )


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame | None:
    """Return the keys with more than `limit` rows and their counts as `group_rows`, or None if there are none.

    This runs one pre-aggregated count over the key columns. The result is marked for broadcast, which is
    safe because it lists only the `MAX_SKEWED_KEYS` most frequent keys. Any key past that cap holds less than
    1/50,000 of the rows, no more than a task's fair share, and needs no skew handling.
    """
    largest_groups = _collect_largest_groups(rows, keys, limit)
    return (
        F.broadcast(rows.sparkSession.createDataFrame(largest_groups))
        if largest_groups.num_rows
        else None
    )


def find_straggler_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return skewed keys like `find_skewed_keys`, or None if the skew is too mild to justify a separate plan.

    Skew is mild if the largest key is within both half a core's share of the rows and `_TOLERANCE` times the limit.
    """
    spark = rows.sparkSession
    largest_groups = _collect_largest_groups(rows, keys, get_max_group_rows(spark))
    if largest_groups.num_rows == 0:
        return None
    max_count = largest_groups["group_rows"][0].as_py()
    num_cores = spark.sparkContext.defaultParallelism
    if (
        max_count <= _TOLERANCE * get_max_group_rows(spark)
        and max_count <= rows.count() / num_cores / 2
    ):
        return None
    return F.broadcast(spark.createDataFrame(largest_groups))


class Layout:
    """A balanced partitioning that places each key in as few partitions as possible.

    Keys are sorted and offset by the cumulative sum of `group_rows` in `key_counts`, then split into equal ranges.
    Spark's range partitioning would run the whole plan twice to sample it. Keys beyond the `MAX_SKEWED_KEYS` largest
    are hash-partitioned, which bounds the broadcast size.
    """

    def __init__(self, key_counts: DataFrame, key: str, min_rows: int, max_rows: int):
        spark = key_counts.sparkSession
        largest_groups = (
            key_counts.orderBy(F.desc("group_rows"))
            .limit(MAX_SKEWED_KEYS)
            .toArrow()
            .sort_by(key)
        )
        counts = largest_groups["group_rows"].to_numpy()
        offsets = largest_groups.append_column(
            "_start", pa.array(counts.cumsum() - counts)
        )
        self._key = key
        self.rows = max(int(counts.sum()), 1)
        self._starts = F.broadcast(spark.createDataFrame(offsets))
        # Hash-partitioned keys also count towards partition size.
        total_rows = (
            self.rows
            if len(counts) < MAX_SKEWED_KEYS
            else key_counts.agg(F.sum("group_rows")).first()[0]
        )
        self.partitions = compute_partition_count(spark, total_rows, min_rows, max_rows)

    @classmethod
    def of(cls, rows: DataFrame, key: str, min_rows: int, max_rows: int) -> "Layout":
        return cls(
            rows.groupBy(key).agg(F.count("*").alias("group_rows")),
            key,
            min_rows,
            max_rows,
        )

    def assign(self, rows: DataFrame, *colocate_by: Column | str) -> DataFrame:
        """Add the partition ID as `_part`. Rows with the same key and `colocate_by` values get the same ID."""
        offset_in_key = F.pmod(F.xxhash64(*colocate_by), "group_rows")
        position = F.coalesce(
            F.col("_start") + offset_in_key,
            F.pmod(F.xxhash64(self._key), F.lit(self.rows)),
        )
        partition_id = F.coalesce(
            (position / self.rows * self.partitions).cast("int"), F.lit(0)
        )
        return lookup_join(rows, self._starts, self._key, match_nulls=True).select(
            *rows.columns, partition_id.alias("_part")
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition by `_part`. Two such DataFrames can join on `_part` and other keys without another shuffle."""
        return rows.repartitionById(max(self.partitions, MIN_PARTITIONS), "_part")


def _row_hash_inputs(rows: DataFrame) -> list[Column | str]:
    """Return the columns to hash when distributing rows across partitions.

    Unlike a random number, the hash is stable across task retries. Duplicate rows are separated only
    if they come from different input partitions.
    """
    return [F.spark_partition_id(), *rows.columns]


def repartition_evenly(
    rows: DataFrame, key: str, counted_in: DataFrame, min_rows: int, max_rows: int
) -> DataFrame:
    """Repartition `rows` using a `Layout` built from the key frequencies in `counted_in`."""
    layout = Layout.of(counted_in, key, min_rows, max_rows)
    return layout.deal(layout.assign(rows, *_row_hash_inputs(rows))).select(
        *rows.columns
    )


def repartition_with_lookup(
    rows: DataFrame,
    key: str,
    dimension: DataFrame,
    on: str,
    min_rows: int,
    max_rows: int,
) -> DataFrame:
    """Combine a left `lookup_join` with `repartition_evenly`, shuffling `rows` once, before adding dimension columns.

    Rows with the same `key` and `on` values form one bucket, or several salted buckets if skewed, and the matching
    dimension row is replicated to each bucket's partition. `rows` is read twice and must be deterministic.
    """
    keys = [key, on]
    rows_per_salt = max(min_rows // 2, 1)
    key_counts = materialize(rows.groupBy(*keys).agg(F.count("*").alias("_rows")))
    layout = Layout(
        key_counts.groupBy(key).agg(F.sum("_rows").alias("group_rows")),
        key,
        min_rows,
        max_rows,
    )
    largest_groups = (
        key_counts.where(F.col("_rows") > rows_per_salt)
        .orderBy(F.desc("_rows"), *keys)
        .limit(MAX_SKEWED_KEYS)
    )
    skewed = F.broadcast(
        largest_groups.select(
            *keys, F.ceil(F.col("_rows") / rows_per_salt).alias("_lots")
        )
    )
    num_salts = F.coalesce("_lots", F.lit(1))

    salt = F.pmod(F.xxhash64(*_row_hash_inputs(rows)), num_salts)
    facts = layout.assign(
        lookup_join(rows, skewed, keys, match_nulls=True), on, salt
    ).drop("_lots")
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    buckets = layout.assign(
        lookup_join(key_counts, skewed, keys, match_nulls=True).withColumn(
            "_lot", all_salts
        ),
        on,
        "_lot",
    )
    target_partitions = buckets.select(on, "_part").repartition(on).distinct()
    replicated_dimension = layout.deal(
        target_partitions.join(dimension.hint("merge"), on)
    )
    joined = layout.deal(facts).join(
        replicated_dimension.hint("shuffle_hash"), ["_part", on], "left"
    )
    return joined.select(
        *rows.columns, *(name for name in dimension.columns if name != on)
    )


class Salting:
    """Salts the skewed keys of `rows` for a join that adaptive query execution cannot balance.

    Call `scatter` on one side to give each row a salt and `replicate` on the other to copy each row to every salt, so
    each pair still matches exactly once. Use `on` as the join keys. If no key is skewed, the plan is unchanged.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], limit: int | None = None):
        spark = rows.sparkSession
        limit = limit or get_max_group_rows(spark)
        self._keys = list(keys)
        self._crowded = find_skewed_keys(rows, keys, limit)
        required_salts = F.ceil(F.coalesce("group_rows", F.lit(1)) / limit)
        self._salts = F.least(required_salts, F.lit(get_shuffle_partitions(spark)))
        self.on = self._keys if self._crowded is None else [*keys, "_salt"]

    def scatter(self, rows: DataFrame, by: str) -> DataFrame:
        return self._with_salt(rows, F.pmod(F.xxhash64(by), self._salts))

    def replicate(self, rows: DataFrame) -> DataFrame:
        return self._with_salt(rows, F.explode(F.sequence(F.lit(0), self._salts - 1)))

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self._crowded is None:
            return rows
        return (
            lookup_join(rows, self._crowded, self._keys)
            .withColumn("_salt", salt)
            .drop("group_rows")
        )

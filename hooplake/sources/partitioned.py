"""Parquet tables partitioned by a string column, with rows sorted within each file."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hooplake.operators.joins import lookup_join
from hooplake.operators.skew import compute_partition_count, repartition_evenly
from hooplake.sources.files import Location
from hooplake.sources.parquet import CREATE_MODE, write_parquet

# Bounds on the rows each task sorts and writes, which also limit task memory and file size.
MIN_ROWS_PER_TASK = 50_000
MAX_TASK_ROWS = 1_000_000

# The partition folder name Spark uses for both null and the empty string.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PREFIX = _NULL_PARTITION + "~"
_DIGEST_PREFIX = _NULL_PARTITION + "-"
_LONG_VALUE_COLUMN = "_long_value"
_MAX_NAME_BYTES = 255
_FILENAME_ENCODING_PROPERTY = "sun.jnu.encoding"


def _takes_any_name(spark: SparkSession, path: str) -> bool:
    """Return whether `path` supports non-ASCII names. Mounted file systems need JVMs started in a UTF-8 locale."""
    if Location(spark, path).scheme != "file":
        return True
    executor_encoding = spark.range(0, 1, 1, 1).selectExpr(
        f"reflect('java.lang.System', 'getProperty', '{_FILENAME_ENCODING_PROPERTY}')"
    )
    return {
        *executor_encoding.first(),
        spark._jvm.java.lang.System.getProperty(_FILENAME_ENCODING_PROPERTY),
    } == {"UTF-8"}


def encode_partition_values(df: DataFrame, partition_by: str, path: str) -> DataFrame:
    """Encode partition values that are invalid folder names at `path` or would be read back as null.

    Such values are escaped. Values too long for a folder name are hashed, with the original stored in an extra
    column. `partitioned_scan` reverses the encoding.
    """
    value = F.col(partition_by)
    needs_escape = (
        (value == "") | value.startswith(_NULL_PARTITION) | value.contains("\0")
    )
    if not _takes_any_name(df.sparkSession, path):
        needs_escape |= F.octet_length(value) > F.length(value)
    escaped = F.when(
        needs_escape, F.concat(F.lit(_ESCAPE_PREFIX), F.url_encode(value))
    ).otherwise(value)
    # Spark percent-encodes some characters in folder names, which can triple the length.
    too_long = (
        F.octet_length(escaped) > (_MAX_NAME_BYTES - len(f"{partition_by}=")) // 3
    )
    encoded = F.when(
        too_long, F.concat(F.lit(_DIGEST_PREFIX), F.sha2(value, 256))
    ).otherwise(escaped)
    return df.withColumn(_LONG_VALUE_COLUMN, F.when(too_long, value)).withColumn(
        partition_by, encoded
    )


def partitioned_sorted_sink(
    df: DataFrame,
    path: str,
    partition_by: str,
    order_by: Sequence[Column],
    compression: str = "zstd",
    mode: str = CREATE_MODE,
    counted_in: DataFrame | None = None,
) -> None:
    """Write a table partitioned by a string column, with each file sorted by `order_by`.

    By default this fails if `path` exists, leaving it untouched; `overwrite` replaces all of it via `write_parquet`.

    Rows are balanced evenly across tasks, even if a skewed value holds a third of them. This requires counting rows
    per value first; pass `counted_in` to take the counts from a table that is cheaper to read.
    """
    balanced = repartition_evenly(
        df,
        partition_by,
        df if counted_in is None else counted_in,
        MIN_ROWS_PER_TASK,
        MAX_TASK_ROWS,
    )
    write_sorted(balanced, path, partition_by, order_by, compression, mode)


def write_sorted(
    df: DataFrame,
    path: str,
    partition_by: str,
    order_by: Sequence[Column],
    compression: str = "zstd",
    mode: str = CREATE_MODE,
) -> None:
    """Write an already repartitioned DataFrame in the same layout as `partitioned_sorted_sink`."""
    # The partition column must be the first sort key, or the writer re-sorts by it and loses the order.
    sorted_df = encode_partition_values(df, partition_by, path).sortWithinPartitions(
        partition_by, *order_by
    )
    write_parquet(
        sorted_df, path, mode, partitionBy=partition_by, compression=compression
    )


def _read_raw_partitions(
    spark: SparkSession, path: str, schema: str, folders: Sequence[str] | None = None
) -> DataFrame:
    reader = spark.read.schema(
        StructType.fromDDL(schema).add(_LONG_VALUE_COLUMN, "string")
    )
    return reader.option("basePath", path).parquet(*(folders or [path]))


def partitioned_scan(
    spark: SparkSession,
    path: str,
    schema: str,
    partition_by: str,
    folders: Sequence[str] | None = None,
) -> DataFrame:
    """Read a partitioned table, or several from `folders` under `path`, with columns in `schema` order.

    The explicit schema stops Spark from inferring a partition value like `007` as a number. Partition pruning
    does not apply to hashed values, so they are scanned separately to preserve it for the rest.
    """
    df = _read_raw_partitions(spark, path, schema, folders)
    value = F.col(partition_by)
    is_hashed = value.isNotNull() & value.startswith(_DIGEST_PREFIX)
    unescaped = F.when(
        value.startswith(_ESCAPE_PREFIX),
        F.url_decode(F.substr(value, F.lit(len(_ESCAPE_PREFIX) + 1))),
    )
    unhashed_df = df.where(~is_hashed).withColumn(
        partition_by, unescaped.otherwise(value)
    )
    hashed_df = df.where(is_hashed).withColumn(partition_by, F.col(_LONG_VALUE_COLUMN))
    return unhashed_df.union(hashed_df).select(*StructType.fromDDL(schema).names)


def compact_partitions(
    spark: SparkSession,
    path: str,
    output: str,
    schema: str,
    partition_by: str,
    order_by: Sequence[Column],
    file_rows: int,
) -> None:
    """Compact partitions with more files than needed into sorted files of about `file_rows` rows at `output`.

    Partitions with a file over twice that size are also rewritten. Column data is read only for rewritten partitions.
    """
    df = _read_raw_partitions(spark, path, schema)
    target_files = F.ceil(F.col("_rows") / file_rows)
    file_stats = df.groupBy(partition_by, "_metadata.file_path").count()
    partition_stats = file_stats.groupBy(partition_by).agg(
        F.sum("count").alias("_rows"),
        F.count("*").alias("files"),
        F.max("count").alias("largest"),
    )
    to_compact = partition_stats.where(
        (F.col("files") > target_files) | (F.col("largest") > 2 * file_rows)
    )
    # Collects one short name per partition, which is less than the file listing Spark needs to plan the scan.
    to_compact = to_compact.select(partition_by, "_rows").toArrow()
    row_counts = dict(zip(*to_compact.to_pydict().values(), strict=True))
    partition_col = F.col(partition_by)
    selected = df.where(
        partition_col.isin(*row_counts)
        | (partition_col.isNull() & F.lit(None in row_counts))
    )

    # Number the output files sequentially and assign them to tasks round-robin. Hashing would assign them unevenly.
    file_counts = -(-to_compact["_rows"].to_numpy() // file_rows)
    offsets = spark.createDataFrame(
        to_compact.append_column("_first", pa.array(file_counts.cumsum() - file_counts))
    )
    file_id = F.col("_first") + F.pmod(
        F.xxhash64(F.spark_partition_id(), *df.columns), target_files
    )
    num_tasks = compute_partition_count(
        spark, sum(row_counts.values()), MIN_ROWS_PER_TASK, file_rows
    )
    assigned = lookup_join(
        selected, offsets, partition_by, match_nulls=True
    ).withColumn("_file", file_id.cast("int"))
    sorted_df = (
        assigned.repartitionById(num_tasks, "_file")
        .select(*df.columns)
        .sortWithinPartitions(partition_col, *order_by)
    )
    writer = sorted_df.write.options(
        partitionOverwriteMode="static", maxRecordsPerFile=file_rows * 5 // 4
    )
    writer.parquet(
        output, mode="overwrite", partitionBy=partition_by, compression="zstd"
    )

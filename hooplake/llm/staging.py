"""Helpers for assigning unique row ids to documents and cleaning up an operator's intermediate data."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.scratch import materialize, create_scratch_folder, temporary_scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def numbered(docs_df: DataFrame) -> DataFrame:
    """Wrap each document in a `doc` struct and add a unique `row` id that increases with `doc_id`.

    `row` equals `doc_id` unless any id is null or duplicated. In that case, surrogate ids are assigned in a
    materialized copy, with nulls last and ties broken by a hash of the text. The struct prevents input columns from
    colliding with an operator's columns.
    """
    doc = F.struct("*").alias("doc")
    doc_id = F.col("doc_id").cast("long")
    invalid_ids_df = (
        docs_df.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1")
    )
    if invalid_ids_df.count() == 0:
        return docs_df.select(doc_id.alias("row"), doc)
    # The last sort key spreads heavily duplicated rows across partitions to avoid skew.
    keyed_df = docs_df.select(
        doc,
        doc_id,
        F.xxhash64("text").alias("content"),
        F.spark_partition_id().alias("origin"),
    )
    sorted_df = materialize(keyed_df).orderBy(
        F.asc_nulls_last("doc_id"), "content", "origin"
    )
    return materialize(
        sorted_df.select(F.monotonically_increasing_id().alias("row"), "doc")
    )


def unwrap_numbered_rows(numbered_df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `doc` struct created by `numbered` and add `columns`, replacing any with the same name."""
    new_columns = {name.lower(): value.alias(name) for name, value in columns.items()}
    doc_columns = [
        new_columns.pop(name.lower(), F.col("doc")[name].alias(name))
        for name in numbered_df.schema["doc"].dataType.names
    ]
    return numbered_df.select(*doc_columns, *new_columns.values())


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files when it finishes instead of waiting for JVM garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to eagerly materialize its result and then delete its other scratch tables."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = f"{create_scratch_folder(spark)}/rows"
        with temporary_scratch(spark), _enable_shuffle_cleanup(spark):
            result_df = step(df, *args, **kwargs)
            result_df.write.parquet(path)
        return spark.read.schema(result_df.schema).parquet(path)

    return wrapper

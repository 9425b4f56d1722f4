"""Helpers for reading deliveries as file streams and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hooplake.scratch import temporary_scratch
from hooplake.sources.csv import SPARK_DIALECT
from hooplake.sources.schemas import SCHEMAS

_CSV_OPTIONS = SPARK_DIALECT | {
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
}


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    file_format: str = "parquet",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the rows of `table` from Parquet or CSV files arriving anywhere under `source_dir`."""
    return (
        spark.readStream.format(file_format)
        .schema(SCHEMAS[table])
        .options(**(_CSV_OPTIONS if file_format == "csv" else {}))
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        # By default Spark skips a file whose modification time is a week older than the newest it has seen.
        .option("maxFileAge", "36500d")
        .load(source_dir)
    )


def build_checkpointed_writer(
    stream_df: DataFrame, root: str, every: str | None
) -> DataStreamWriter:
    """Build a stream writer that checkpoints under `root`.

    `every` is the trigger interval, such as `1 minute`. Without it the query processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream_df.writeStream.option(
        "checkpointLocation", f"{root}/checkpoint"
    ).trigger(**trigger)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    root: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its ID.

    `process_batch` must be idempotent, because the last batch may be replayed after a restart.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return (
        build_checkpointed_writer(stream_df, root, every)
        .outputMode(mode)
        .foreachBatch(process_with_cleanup)
        .start()
    )

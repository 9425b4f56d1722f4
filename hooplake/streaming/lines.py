"""Streams that append box score lines to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hooplake.operators.joins import sharing_key
from hooplake.plans.boxscore import (
    LINE_COLUMNS,
    LINE_SCHEMA,
    RAW_COLUMNS,
    clean_boxscore,
)
from hooplake.plans.boxstats import BOXSTATS_SCHEMA, with_careers
from hooplake.plans.players import player_careers
from hooplake.scratch import materialize
from hooplake.sources.partitioned import partitioned_scan, encode_partition_values
from hooplake.sources.versioned import BatchTable
from hooplake.streaming.feeds import build_checkpointed_writer, start_foreach_batch


def start_boxstats(
    boxscore: DataFrame, player_info: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Clean incoming lines, join careers from the static `player_info`, and append to a table partitioned by team.

    Spark's file sink logs the files of each batch, so a replayed batch adds no rows. Careers are computed
    once, when the stream starts.
    """
    # A shuffle hash join with careers as the build side avoids sorting the batch, however large it is.
    stats = with_careers(
        clean_boxscore(boxscore),
        materialize(player_careers(player_info)).hint("shuffle_hash"),
    )
    table_path = f"{root}/player_boxstats"
    # Rebalancing writes few files per team and batch, but still splits a team that is too large for one task.
    writer = build_checkpointed_writer(
        encode_partition_values(stats, "team", table_path).hint("rebalance", "team"),
        root,
        every,
    )
    return writer.start(
        table_path, format="parquet", partitionBy="team", compression="zstd"
    )


def read_boxstats(spark: SparkSession, root: str) -> DataFrame:
    """Read the `player_boxstats` analysis table written by the stream so far."""
    return partitioned_scan(spark, f"{root}/player_boxstats", BOXSTATS_SCHEMA, "team")


def _distinct_lines_table(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, f"{root}/lines", LINE_SCHEMA, sort_by="game_id")


def _find_new_lines(lines: DataFrame, existing_lines: DataFrame) -> DataFrame:
    """Return the distinct `lines` not in `existing_lines`, using one shuffle with map-side deduplication."""
    all_lines = lines.withColumn("is_seen", F.lit(False)).unionByName(
        existing_lines.withColumn("is_seen", F.lit(True))
    )
    return (
        all_lines.groupBy(*LINE_COLUMNS)
        .agg(F.bool_or("is_seen").alias("is_seen"))
        .where("NOT is_seen")
    )


def start_distinct_lines(
    boxscore: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Clean, deduplicate and append incoming lines, no matter how late the duplicates arrive.

    The output table serves as the deduplication state, which also makes batch replays idempotent.
    """

    def append_new_lines(batch_df: DataFrame, _: int) -> None:
        table = _distinct_lines_table(batch_df.sparkSession, root)
        with sharing_key(batch_df, "game_id") as filter_to_batch_games:
            table.apply(
                _find_new_lines(
                    clean_boxscore(batch_df), filter_to_batch_games(table.read())
                )
            )

    return start_foreach_batch(
        boxscore.select(*RAW_COLUMNS), append_new_lines, root, every
    )


def read_distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the deduplicated lines written so far."""
    return _distinct_lines_table(spark, root).read()

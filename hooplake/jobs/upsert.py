"""Maintains a table of current box score lines by upserting batches of new and corrected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.operators.dedupe import dedupe_by_max
from hooplake.operators.groups import Groups
from hooplake.operators.joins import sharing_key
from hooplake.plans.boxscore import (
    LINE_KEY,
    VERSION_ORDER_COLUMNS,
    VERSION_SCHEMA,
    parse_line_versions,
    drop_withdrawn_lines,
)
from hooplake.sources.versioned import BatchTable


def get_latest_versions_table(spark: SparkSession, target: str) -> BatchTable:
    """Return the table holding the latest version of each line.

    Withdrawn lines are kept as tombstones so that an older scrape cannot reinsert them.
    """
    return BatchTable(spark, target, VERSION_SCHEMA, keys=LINE_KEY, sort_by="game_id")


def resolve_latest_versions(stored_df: DataFrame, boxscore: DataFrame) -> DataFrame:
    """Deduplicate stored and incoming rows to the latest version of each line.

    `is_new` is true only if that version ranks strictly higher than all stored versions.
    """
    incoming_df = parse_line_versions(boxscore).withColumn("is_new", F.lit(True))
    versions = incoming_df.unionByName(stored_df.withColumn("is_new", F.lit(False)))
    game_groups = Groups.bounded(versions, ["game_id"])
    return game_groups.transform(
        lambda df: dedupe_by_max(
            df, LINE_KEY, [*VERSION_ORDER_COLUMNS, ~F.col("is_new")]
        )
    ).rows()


def upsert_boxscore(boxscore: DataFrame, target: str) -> None:
    """Upsert raw box score rows into the table at `target`, applying inserts, updates and soft deletes.

    Only games in the incoming batch are shuffled, and only changed lines are written. The result is independent
    of batch boundaries and order, so the upsert is idempotent.
    """
    table = get_latest_versions_table(boxscore.sparkSession, target)
    with sharing_key(boxscore, "game_id") as filter_to_batch_games:
        table.apply(
            resolve_latest_versions(
                filter_to_batch_games(table.history()), boxscore
            ).where("is_new")
        )


def read_current_lines(spark: SparkSession, target: str) -> DataFrame:
    """Read the current line for each player and game, as of the last committed upsert."""
    return drop_withdrawn_lines(get_latest_versions_table(spark, target).read())

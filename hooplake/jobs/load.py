"""Writes the analysis table as Parquet, partitioned by team and sorted by points descending within each file."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.errors import IncompleteTable, InvalidArgument, TargetExists
from hooplake.operators.skew import repartition_with_lookup
from hooplake.plans.boxscore import clean_boxscore
from hooplake.plans.boxstats import BOXSTATS_SCHEMA
from hooplake.plans.players import player_careers
from hooplake.sources.files import Location
from hooplake.sources.journal import Lease
from hooplake.sources.lake import read_tables
from hooplake.sources.parquet import CREATE_MODE, OVERWRITE_MODE
from hooplake.sources.partitioned import (
    MAX_TASK_ROWS,
    MIN_ROWS_PER_TASK,
    partitioned_scan,
    write_sorted,
)

MODES = (CREATE_MODE, OVERWRITE_MODE)

# The marker holds a random version ID that changes with the table's files. The suffix is appended during file swaps.
_COMPLETION_MARKER = "_COMPLETE"
_INCOMPLETE_SUFFIX = " broken"


def get_file_sort_order() -> list[Column]:
    return [F.desc_nulls_last("PTS")]


def get_runs_folder(spark: SparkSession, target: str) -> Location:
    """Return the folder containing the journals and shared lease of the jobs that modify the table."""
    return Location(spark, f"{target.rstrip('/')}.runs")


def require_writable(spark: SparkSession, target: str, mode: str) -> None:
    """Validate the write mode and target, failing fast if the load would duplicate, skip or destroy data.

    Overwrite mode only replaces an analysis table, so a mistyped target path cannot delete unrelated data.
    """
    if mode not in MODES:
        raise InvalidArgument(f"mode must be one of {MODES}, not {mode!r}")
    table_dir = Location(spark, target)
    if mode == CREATE_MODE and table_dir.exists():
        raise TargetExists(
            f"{target} already exists, and the job was not told to overwrite it"
        )
    if unexpected_entries := [
        name for name in table_dir.names() if not name.startswith(("team=", "_", "."))
    ]:
        raise InvalidArgument(
            f"{target} holds {unexpected_entries[0]}, so it is not an analysis table to overwrite"
        )


def _write_with_careers(
    lines: DataFrame, careers: DataFrame, target: str, mode: str
) -> None:
    stats = repartition_with_lookup(
        lines, "team", careers, "player", MIN_ROWS_PER_TASK, MAX_TASK_ROWS
    )
    write_sorted(
        stats.select("player", *stats.drop("player").columns),
        target,
        "team",
        get_file_sort_order(),
        mode=mode,
    )


def write_by_team(
    lines: DataFrame, careers: DataFrame, target: str, mode: str = CREATE_MODE
) -> None:
    """Join cleaned box score lines with careers and write the result partitioned by team."""
    require_writable(lines.sparkSession, target, mode)
    _write_with_careers(lines, careers, target, mode)


def read_lines_and_careers(
    spark: SparkSession, lake: str
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned box score lines and player careers that are joined to build the analysis table."""
    boxscore, player_info = read_tables(spark, lake, "boxscore", "player_info")
    return clean_boxscore(boxscore), player_careers(player_info)


def mark_table_complete(spark: SparkSession, target: str) -> None:
    """Write the completion marker with a new version ID. Overwriting the table also deletes the marker."""
    (Location(spark, target) / _COMPLETION_MARKER).write_text(uuid.uuid4().hex)


def mark_table_incomplete(spark: SparkSession, target: str) -> None:
    """Make reads fail until the table is marked complete again. The version ID is preserved."""
    if is_table_complete(spark, target):
        (Location(spark, target) / _COMPLETION_MARKER).write_text(
            read_stored_version(spark, target) + _INCOMPLETE_SUFFIX
        )


def is_table_complete(spark: SparkSession, target: str) -> bool:
    marker = Location(spark, target) / _COMPLETION_MARKER
    return marker.exists() and not marker.read_text().endswith(_INCOMPLETE_SUFFIX)


def read_stored_version(spark: SparkSession, target: str) -> str | None:
    """Return the version ID from the completion marker, or None if there is no marker."""
    marker = Location(spark, target) / _COMPLETION_MARKER
    return (
        marker.read_text().removesuffix(_INCOMPLETE_SUFFIX) if marker.exists() else None
    )


def load_boxstats(
    spark: SparkSession, lake: str, target: str, mode: str = CREATE_MODE
) -> None:
    """Build and write the analysis table from the lake. Fails if the target exists, except in overwrite mode."""
    write_by_team(*read_lines_and_careers(spark, lake), target, mode)
    mark_table_complete(spark, target)


def append_boxstats(boxscore: DataFrame, player_info: DataFrame, target: str) -> None:
    """Clean and append raw box score lines, creating the table if needed. Adds one or more files per team.

    Not idempotent: duplicate lines are not detected. Use `IncrementalBoxstats` if the job may be retried.
    """
    spark = boxscore.sparkSession
    lines = clean_boxscore(boxscore)
    with Lease(get_runs_folder(spark, target) / "lease"):
        if Location(spark, target).exists():
            _require_table_complete(spark, target)
            # Change the version first, in case the job fails between writing its files and updating the marker.
            mark_table_complete(spark, target)
        _write_with_careers(lines, player_careers(player_info), target, "append")
        mark_table_complete(spark, target)


def _require_table_complete(spark: SparkSession, target: str) -> None:
    if not is_table_complete(spark, target):
        raise IncompleteTable(f"{target} does not hold a complete analysis table")


def read_boxstats(spark: SparkSession, target: str) -> DataFrame:
    """Read the analysis table, raising `IncompleteTable` unless it is marked complete."""
    _require_table_complete(spark, target)
    return partitioned_scan(spark, target, BOXSTATS_SCHEMA, "team")

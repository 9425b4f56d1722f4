"""Compacts the small files that appends create in the analysis table, preserving its layout and all rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.errors import IncompleteTable, InvalidArgument
from hooplake.jobs import load
from hooplake.operators.joins import lookup_join
from hooplake.plans.boxstats import BOXSTATS_SCHEMA
from hooplake.quality.totals import team_totals
from hooplake.scratch import temporary_scratch
from hooplake.sources.files import Location
from hooplake.sources.journal import Journal, Lease, StageListener
from hooplake.sources.partitioned import compact_partitions

TARGET_ROWS_PER_FILE = 1_000_000
STAGE_MERGED = "files-merged"
STAGE_SWAPPED_PREFIX = "swapped-"


def compact_boxstats(
    spark: SparkSession,
    target: str,
    file_rows: int = TARGET_ROWS_PER_FILE,
    on_stage: StageListener | None = None,
) -> str:
    """Rewrite team partitions that have too many files or an oversized file, targeting `file_rows` rows per file.

    Compacted files are written once to a staging directory next to the table, then each partition is swapped in with
    two renames. Reads fail during the swaps. If interrupted at any point, call again to resume. Returns the backup
    directory containing the replaced files, which can be expired by a retention policy.
    """
    table_dir = Location(spark, target)
    runs_dir = load.get_runs_folder(spark, target)
    if not table_dir.moves_folders:
        raise InvalidArgument(
            f"{target} is on storage that cannot move folders; load the table afresh instead"
        )
    with Lease(runs_dir / "lease") as lease:
        if (version := load.read_stored_version(spark, target)) is None:
            raise IncompleteTable(f"{target} does not hold a complete analysis table")
        # An append or load after an interrupted attempt changes the version, so stale staged files are never reused.
        journal = Journal(runs_dir / "compactions", version, on_stage)
        staging_dir = journal.folder / "merged"
        backup_dir = journal.folder / "replaced"
        if not journal.finished(STAGE_MERGED):
            with temporary_scratch(spark):
                compact_partitions(
                    spark,
                    target,
                    str(staging_dir),
                    BOXSTATS_SCHEMA,
                    "team",
                    load.get_file_sort_order(),
                    file_rows,
                )
            journal.record(STAGE_MERGED)

        lease.confirm()
        load.mark_table_incomplete(spark, target)
        for partition in (
            name for name in staging_dir.names() if name.startswith("team=")
        ):
            if not (backup_dir / partition).exists():
                (table_dir / partition).move(backup_dir / partition)
            (staging_dir / partition).move(table_dir / partition)
            if on_stage:
                on_stage(f"{STAGE_SWAPPED_PREFIX}{partition}")
            lease.confirm()
        # Restore a partition from backup if its staged files expired between attempts.
        for partition in set(backup_dir.names()) - set(table_dir.names()):
            (backup_dir / partition).move(table_dir / partition)
        load.mark_table_complete(spark, target)
    return str(backup_dir)


def summarize_team_partitions(spark: SparkSession, target: str) -> DataFrame:
    """Return per-team totals for the stored table, with each partition's file count in `files`."""
    stats = load.read_boxstats(spark, target)
    # Count files separately: a second distinct count alongside the player count would aggregate every row three times.
    file_counts = (
        stats.select("team", F.input_file_name())
        .distinct()
        .groupBy("team")
        .agg(F.count("*").alias("files"))
    )
    return lookup_join(
        team_totals(stats), file_counts, "team", "inner", match_nulls=True
    )

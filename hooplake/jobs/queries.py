"""Queries that run a job against a lake, write to scratch storage and read the output back."""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.errors import TargetExists
from hooplake.jobs import dashboard, history, load, quarantine
from hooplake.plans.boxscore import LINE_SCHEMA
from hooplake.plans.queries import clean_boxscore, player_careers
from hooplake.scratch import materialize, create_scratch_folder
from hooplake.sources import partitioned
from hooplake.sources.lake import read_table


def _assert_write_rejected(write_func: Callable[[], object]) -> None:
    """Assert that writing to an existing target fails, so a repeated load cannot duplicate or overwrite data."""
    try:
        write_func()
    except (TargetExists, AnalysisException) as exc:
        if "already exists" not in str(exc):
            raise
    else:
        raise RuntimeError("a second write to the same target was not refused")


def player_boxstats_load(spark: SparkSession, lake: str) -> DataFrame:
    """Write the analysis table partitioned by team and read it back."""
    target = f"{create_scratch_folder(spark)}/player_boxstats"
    load.load_boxstats(spark, lake, target)
    return load.read_boxstats(spark, target)


def dashboard_refresh(spark: SparkSession, lake: str) -> DataFrame:
    """Publish the four chart extracts from one stored analysis table and read them back."""
    extracts_dir = create_scratch_folder(spark)
    dashboard.publish_charts(player_boxstats_load(spark, lake), extracts_dir)
    return dashboard.read_charts(spark, extracts_dir)


def dashboard_sample_extract(spark: SparkSession, lake: str) -> DataFrame:
    """Return a stratified sample of the analysis table with sampling weights, 500 rows per team."""
    target = f"{create_scratch_folder(spark)}/sample"
    dashboard.write_sample_extract(spark, lake, target)
    return spark.read.parquet(target)


def player_career_history(spark: SparkSession, lake: str) -> DataFrame:
    """Return every version of each player's record, with its validity dates."""
    target = f"{create_scratch_folder(spark)}/career_history"
    history.write_career_history(read_table(spark, lake, "player_info"), target)
    return spark.read.parquet(target)


def boxscore_quarantine(spark: SparkSession, lake: str) -> DataFrame:
    """Return the raw box score lines that fail validation, with their violation reasons."""
    target = f"{create_scratch_folder(spark)}/validated"
    quarantine.split_boxscore(read_table(spark, lake, "boxscore"), target)
    quarantined_df = quarantine.read_split(spark, target, quarantine.QUARANTINE)
    return quarantined_df.select(
        "game_id", "teamName", "playerName", "MP", "PTS", "reasons"
    )


def sink_error_if_exists(spark: SparkSession, lake: str) -> DataFrame:
    """Load and return the analysis table, verifying that a second load to the same target is rejected."""
    target = f"{create_scratch_folder(spark)}/player_boxstats"
    load.load_boxstats(spark, lake, target)
    _assert_write_rejected(lambda: load.load_boxstats(spark, lake, target))
    return load.read_boxstats(spark, target)


def partitioned_sorted_sink(spark: SparkSession, lake: str) -> DataFrame:
    """Write and read back cleaned lines, partitioned by team, sorted by points descending, with LZ4 for fast reads."""
    target = f"{create_scratch_folder(spark)}/lines"
    partitioned.partitioned_sorted_sink(
        clean_boxscore(spark, lake), target, "team", [F.desc("PTS")], "lz4_raw"
    )
    return partitioned.partitioned_scan(spark, target, LINE_SCHEMA, "team")

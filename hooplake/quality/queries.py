"""Data quality reports on a lake."""

from pyspark.sql import DataFrame, SparkSession

from hooplake.quality import changes, names, reconciliation
from hooplake.sources.lake import read_lake, read_table, read_tables


def lake_orphan_report(spark: SparkSession, lake: str) -> DataFrame:
    """Check the referential integrity of game, player and team foreign keys."""
    return reconciliation.build_orphan_report(read_lake(spark, lake))


def score_reconciliation(spark: SparkSession, lake: str) -> DataFrame:
    """Reconcile each listed final score with the box score and the play log."""
    return reconciliation.score_reconciliation(
        *read_tables(spark, lake, "boxscore", "games", "play_data")
    )


def shot_reconciliation(spark: SparkSession, lake: str) -> DataFrame:
    """Return players whose box score line does not match their shots in the play log."""
    return reconciliation.reconcile_shots(
        *read_tables(spark, lake, "boxscore", "play_data")
    )


def line_corrections(spark: SparkSession, lake: str) -> DataFrame:
    """Return box score lines that a later scrape corrected, withdrew or reinstated, with the delay in days."""
    return changes.find_line_corrections(read_table(spark, lake, "boxscore"))


def unmatched_players(spark: SparkSession, lake: str) -> DataFrame:
    """Return box score names with no matching career, with the reason for each."""
    return names.find_unmatched_players(
        *read_tables(spark, lake, "boxscore", "player_info")
    )


def player_name_matching(spark: SparkSession, lake: str) -> DataFrame:
    """Return the closest player record for each name that has no exact match."""
    return names.propose_matches(*read_tables(spark, lake, "boxscore", "player_info"))


def player_identity_clusters(spark: SparkSession, lake: str) -> DataFrame:
    """Cluster player name variants across the lake and pick a canonical spelling for each cluster."""
    return names.cluster_player_names(
        *read_tables(spark, lake, "boxscore", "player_info", "salaries")
    )


def namesake_career_resolution(spark: SparkSession, lake: str) -> DataFrame:
    """For players who share a name, assign each game to the career that spans its season."""
    return names.resolve_namesakes(
        *read_tables(spark, lake, "boxscore", "games", "player_info")
    )

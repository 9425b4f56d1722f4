"""Incrementally updates the analysis table from new rows, avoiding a full rebuild.

Every file contains rows for many players, so rewriting the files affected by a changed record would rewrite
nearly the whole table. Updates use merge-on-read instead: an increment writes the new lines, plus the existing
lines of changed players with their updated careers. Readers filter out superseded rows using a small lookup of
those players. When that lookup or the folder count reaches its limit, a full rewrite resets both.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.errors import IncompleteTable
from hooplake.jobs.load import write_by_team
from hooplake.operators.dedupe import dedupe_by_max
from hooplake.operators.joins import lookup_join
from hooplake.plans.boxscore import clean_boxscore
from hooplake.plans.boxstats import BOXSTATS_SCHEMA
from hooplake.plans.players import (
    RECORD_COLUMNS,
    parse_player_records,
    with_career_spans,
)
from hooplake.sources.partitioned import partitioned_scan
from hooplake.sources.versioned import Version, VersionStore

# The lookup of revised players is broadcast, so its size is capped.
MAX_REVISED_PLAYERS = 500_000
MAX_FOLDERS = 32

# Each row tracks the table version that inserted it and the version that last changed its career columns.
_STORED_SCHEMA = f"{BOXSTATS_SCHEMA}, inserted_in INT, career_from INT"


class IncrementalBoxstats:
    """The analysis table at `target`, partitioned by team and stored alongside the deduplicated player records."""

    def __init__(self, spark: SparkSession, target: str):
        self._spark = spark
        self._target = target.rstrip("/")
        self._versions = VersionStore(spark, target)

    def apply(self, label: str, boxscore: DataFrame, player_info: DataFrame) -> None:
        """Apply an increment, skipping it if `label` was already applied. The first increment creates the table.

        Historical raw data is not reread. Changes are only visible after commit, so a failed call is safe to retry.
        """
        base = self._versions.latest()
        applied_labels = base.notes.get("increments", [])
        if label in applied_labels:
            return
        next_version = base.number + 1
        folder = self._versions.new_path()
        self._merged_records(base, player_info).write.parquet(
            self._players_path(folder)
        )
        players = self._players(folder)

        lines = clean_boxscore(boxscore).withColumn("inserted_in", F.lit(next_version))
        paths = [folder]
        last_rewrite_version = next_version
        if base.paths:
            existing_lines = self._rows(base).select(*lines.columns)
            if self._can_append(base, players):
                revised_players = F.broadcast(
                    _get_players_revised_after(players, base.number)
                )
                existing_lines = lookup_join(
                    existing_lines, revised_players, "player", "semi"
                )
                paths = [*base.paths, folder]
                last_rewrite_version = base.notes["rewritten_in"]
            lines = lines.unionByName(existing_lines)
        write_by_team(lines, with_career_spans(players), self._versions.resolve(folder))
        self._versions.commit(
            base,
            paths,
            increments=[*applied_labels, label],
            rewritten_in=last_rewrite_version,
        )

    def read(self) -> DataFrame:
        """Read the table, with a `change` column giving each row's change type in the latest increment."""
        version = self._versions.latest()
        if not version.paths:
            raise IncompleteTable(f"no increment has been applied at {self._target}")
        change_type = (
            F.when(F.col("inserted_in") == version.number, "inserted")
            .when(F.col("career_from") == version.number, "updated")
            .otherwise("unchanged")
        )
        return (
            self._rows(version)
            .withColumn("change", change_type)
            .drop("inserted_in", "career_from")
        )

    def _merged_records(self, base: Version, player_info: DataFrame) -> DataFrame:
        """Return each player's highest-ranked record and the version that introduced it, ignoring all-null records."""
        records = (
            parse_player_records(player_info)
            .dropna(subset="player")
            .dropna("all", subset=RECORD_COLUMNS)
        )
        records = records.withColumn("career_from", F.lit(base.number + 1))
        if base.paths:
            records = records.unionByName(self._players(base.paths[-1]))
        return dedupe_by_max(
            records, ["player"], [*RECORD_COLUMNS, -F.col("career_from")]
        )

    def _can_append(self, base: Version, players: DataFrame) -> bool:
        revised_players = _get_players_revised_after(
            players, base.notes["rewritten_in"]
        )
        return (
            len(base.paths) < MAX_FOLDERS
            and revised_players.count() <= MAX_REVISED_PLAYERS
        )

    def _rows(self, version: Version) -> DataFrame:
        """Read the rows of `version`, excluding those superseded by a career update."""
        folders = [self._versions.resolve(path) for path in version.paths]
        stored_df = partitioned_scan(
            self._spark, self._versions.data, _STORED_SCHEMA, "team", folders
        )
        if len(folders) == 1:
            return stored_df
        revised_players = _get_players_revised_after(
            self._players(version.paths[-1]), version.notes["rewritten_in"]
        )
        joined_df = lookup_join(stored_df, F.broadcast(revised_players), "player")
        return joined_df.where("revised_in IS NULL OR revised_in = career_from").drop(
            "revised_in"
        )

    def _players_path(self, folder: str) -> str:
        return f"{self._target}/players/{folder}"

    def _players(self, folder: str) -> DataFrame:
        return self._spark.read.parquet(self._players_path(folder))


def _get_players_revised_after(players: DataFrame, version: int) -> DataFrame:
    return players.where(F.col("career_from") > version).select(
        "player", F.col("career_from").alias("revised_in")
    )

"""Versioned Parquet tables that support reads during updates.

A write adds new files and then commits the next version number with a manifest of the paths that now make up
the table. Readers use the latest manifest, so a job that fails before committing leaves the table unchanged.
Data files are never modified or deleted; the storage layer can expire directories that no active version references.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hooplake.errors import ConcurrentUpdate
from hooplake.operators.joins import lookup_join
from hooplake.operators.sieve import split_candidate_matches
from hooplake.sources.files import Location

_RECENT = "recent"


@dataclass(frozen=True)
class Version:
    number: int = 0
    paths: list[str] = field(default_factory=list)
    """Directories, relative to the table's data directory."""
    notes: dict = field(default_factory=dict)


class VersionStore:
    """Reads and commits the version manifests of the table stored under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._lists = Location(spark, root) / "versions"
        self.data = f"{root.rstrip('/')}/data"

    def latest(self) -> Version:
        number = self._recent_number() or self._lists.last_number()
        while self._lists.numbered(number + 1).exists():
            number += 1
        return (
            Version(number, **json.loads(self._lists.numbered(number).read_text()))
            if number
            else Version()
        )

    def _recent_number(self) -> int:
        """Read the version hint, which avoids listing every manifest of a long-running stream. It may be stale or 0."""
        hint_file = self._lists / _RECENT
        try:
            return int(hint_file.read_text()) if hint_file.exists() else 0
        except (ValueError, Py4JJavaError):
            return 0

    @staticmethod
    def new_path() -> str:
        return f"write={uuid.uuid4().hex}"

    def resolve(self, path: str) -> str:
        return f"{self.data}/{path}"

    def commit(self, base: Version, paths: list[str], **notes) -> Version:
        """Commit `paths` as the next version after `base`."""
        version = Version(base.number + 1, paths, base.notes | notes)
        if not self._lists.numbered(version.number).claim(
            json.dumps({"paths": paths, "notes": version.notes})
        ):
            raise ConcurrentUpdate(
                f"version {version.number} in {self._lists} was committed by another writer"
            )
        (self._lists / _RECENT).write_text(str(version.number))
        return version


class BatchTable:
    """A table updated in batches, where the cost of writing a batch is independent of the table size.

    Without `keys` a batch is appended. With `keys` it is upserted, replacing all earlier rows with the same keys.
    Every `FOLD` batches of the same generation are compacted into one of the next, so after n batches a reader
    opens O(log n) directories and each row has been rewritten O(log n) times. A table of transient state can pass a
    `still_needed` retention filter. It is then compacted two batches at a time, and each compaction applies the filter.

    An instance sees a snapshot from when it was opened, plus its own commits. A batch computed from
    a snapshot that another writer has since superseded is rejected with `ConcurrentUpdate`.
    """

    FOLD = 8

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str] = (),
        sort_by: str | None = None,
        still_needed: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._versions = VersionStore(spark, root)
        self._current = self._versions.latest()
        self._schema = StructType.fromDDL(f"{schema}, _version BIGINT")
        self._keys = keys
        self._sort_by = sort_by
        self._still_needed = still_needed or (lambda df: df)
        self._fold_size = 2 if still_needed else self.FOLD

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._without_replaced(self._current.paths).drop("_version")

    def history(self) -> DataFrame:
        """Return the current rows plus superseded rows not yet compacted. Unlike `read`, this is always a plain scan."""
        return self._scan(self._current.paths).drop("_version")

    def apply(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Commit a batch, or skip it as a replay if `batch_id` is not greater than the last one applied."""
        base = self._current
        last_batch_id = base.notes.get("batch_id", -1)
        if batch_id is not None and batch_id <= last_batch_id:
            return
        self._current = self._versions.commit(
            base,
            [
                *base.paths,
                self._write(df.withColumn("_version", F.lit(base.number + 1))),
            ],
            generations=[*base.notes.get("generations", []), 0],
            batch_id=last_batch_id if batch_id is None else batch_id,
        )
        while (
            last_generations := self._current.notes["generations"][-self._fold_size :]
        ) == last_generations[:1] * self._fold_size:
            self._fold(self._fold_size)

    def compact(self) -> None:
        """Compact all batches into one, so that reading the table is a plain scan."""
        if len(self._current.paths) > 1:
            self._fold(len(self._current.paths))

    def _fold(self, num_batches: int) -> None:
        paths = self._current.paths
        generations = self._current.notes["generations"]
        self._current = self._versions.commit(
            self._current,
            [
                *paths[:-num_batches],
                self._write(
                    self._still_needed(self._without_replaced(paths[-num_batches:]))
                ),
            ],
            generations=[*generations[:-num_batches], generations[-num_batches] + 1],
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(
            *map(self._versions.resolve, paths)
        )

    def _write(self, df: DataFrame) -> str:
        path = self._versions.new_path()
        output_df = df.sortWithinPartitions(self._sort_by) if self._sort_by else df
        output_df.to(self._schema).write.parquet(self._versions.resolve(path))
        return path

    def _without_replaced(self, paths: Sequence[str]) -> DataFrame:
        """Read `paths`, keeping only the latest version of each key.

        The oldest batch is usually most of the table, so it is only filtered by the later batches' keys, not ranked.
        """
        if not self._keys or len(paths) <= 1:
            return self._scan(paths)
        base_df = self._scan(paths[:1])
        updates_df = self._scan(paths[1:])
        candidates_df, unmatched_df = split_candidate_matches(
            base_df, updates_df, self._keys
        )
        updated_keys = (
            updates_df.select(*self._keys)
            .distinct()
            .withColumn("_replaced", F.lit(True))
        )
        flagged_df = lookup_join(
            candidates_df, updated_keys, self._keys, match_nulls=True
        )
        unchanged_df = unmatched_df.union(
            flagged_df.where("_replaced IS NULL").drop("_replaced")
        )
        version_rank = F.rank().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("_version"))
        )
        return unchanged_df.unionByName(
            updates_df.withColumn("_age", version_rank).where("_age = 1").drop("_age")
        )

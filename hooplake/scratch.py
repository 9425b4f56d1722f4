"""Intermediate tables in shared storage that truncate lineage and survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from hooplake.errors import JobError
from hooplake.session import is_local
from hooplake.sources.files import Location, OwnFolder

_current_scratch_folder: ContextVar[str | None] = ContextVar(
    "enclosing_folder", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    if (
        root := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return root
    if not is_local(spark):
        raise JobError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _create_folder(spark: SparkSession) -> OwnFolder:
    return Location(
        spark, _current_scratch_folder.get() or _get_scratch_root(spark)
    ).new_folder("hooplake")


def _create_retained_folder(spark: SparkSession) -> OwnFolder:
    folder = _create_folder(spark)
    if _current_scratch_folder.get() is None:
        folder.remove_at_exit()
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new, empty folder under `spark.checkpoint.dir`.

    It lasts until the enclosing `temporary_scratch` block ends, or else until the application does.
    """
    return str(_create_retained_folder(spark).location)


@contextmanager
def _scratch_scope(folder: OwnFolder) -> Iterator[None]:
    token = _current_scratch_folder.set(str(folder.location))
    try:
        yield
    finally:
        _current_scratch_folder.reset(token)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders and tables created in the `with` block. Required for long-running jobs."""
    folder = _create_folder(spark)
    try:
        with _scratch_scope(folder):
            yield
    finally:
        folder.remove()


class IterationCheckpointer:
    """Manages scratch storage for loops in which each iteration reads only the previous iteration's output."""

    def __init__(self, spark: SparkSession):
        self._root = _create_retained_folder(spark).location
        self._previous: OwnFolder | None = None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Start an iteration whose scratch tables are retained until the following iteration completes."""
        folder = self._root.new_folder("pass")
        with _scratch_scope(folder):
            yield
        if self._previous:
            self._previous.remove()
        self._previous = folder


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back, using the `reader` session if given.

    Downstream plans get accurate size statistics, so Spark broadcasts the table only if it is actually small.
    """
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and return the table with the aggregate `metrics` observed during the write."""
    observation = Observation()
    table = materialize(
        rows.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        )
    )
    return table, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

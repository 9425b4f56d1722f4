"""Read and write the lake, which stores one Parquet table per delivered file at `<root>/<table>.parquet`.

On storage without atomic folder renames, each snapshot is a subfolder of the table path, and a small pointer file
records the current folder of every table. The readers in this module resolve that pointer.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hooplake.errors import IncompleteLake, InvalidArgument
from hooplake.sources.files import Location
from hooplake.sources.parquet import OVERWRITE_MODE, write_parquet
from hooplake.sources.schemas import TABLES

# The publish journal folder and stage markers. Between these stages, a rename-based publish mixes two snapshots.
INGESTS_DIR = "_ingests"
PUBLISHING = "publishing"
PUBLISHED = "lake-published"


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_pointer(
    spark: SparkSession, root: str, *, require_complete: bool = True
) -> dict[str, str]:
    """Return the current snapshot folder name for each table published by pointer.

    By default, raises `IncompleteLake` if the latest rename-based publish started but has not finished.
    """
    ingests = Location(spark, root) / INGESTS_DIR
    for number in range(ingests.last_number(), 0, -1):
        stages = ingests.numbered(number).names()
        if PUBLISHED in stages:
            return json.loads(
                (ingests.numbered(number) / PUBLISHED).read_text() or "{}"
            )
        if PUBLISHING in stages and require_complete:
            raise IncompleteLake(
                f"{root} is half published; finish or repeat the ingest first"
            )
    return {}


def read_lake(
    spark: SparkSession, root: str, tables: Iterable[str] = TABLES
) -> dict[str, DataFrame]:
    """Read the given tables from a single, fully published snapshot."""
    pointer = read_pointer(spark, root)
    return {
        table: spark.read.parquet(f"{table_path(root, table)}/{pointer.get(table, '')}")
        for table in tables
    }


def read_tables(spark: SparkSession, root: str, *tables: str) -> list[DataFrame]:
    """Read tables with `read_lake` and return them as a list in the requested order."""
    return list(read_lake(spark, root, tables).values())


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table from a fully published lake."""
    return read_lake(spark, root, [table])[table]


def parquet_scan(
    spark: SparkSession, root: str, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read one lake table, optionally selecting only `columns`. Fails if a column is missing."""
    df = read_table(spark, root, table)
    return df.select(*columns) if columns else df


def lake_write(df: DataFrame, root: str, table: str) -> None:
    """Overwrite the table's snapshot with `df`. To replace several tables together, use `publish_tables`."""
    if table in read_pointer(df.sparkSession, root, require_complete=False):
        raise InvalidArgument(
            f"{table} in {root} is published by pointer, so it can only be published again"
        )
    write_parquet(df, table_path(root, table), OVERWRITE_MODE)

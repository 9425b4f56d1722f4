"""Shared test helpers: a local Spark session, small raw tables, and comparison with DuckDB."""

import io
import math
import os
import random
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hooplake.definitions import get_query_sql
from hooplake.session import build_session
from hooplake.sources.csv import csv_write
from hooplake.sources.schemas import SCHEMAS

SPARK_ERRORS = (Py4JJavaError, PySparkException)

NOON = datetime(2021, 1, 2, 12)

# Default column values for each table's synthetic rows. Tests override them as needed.
DEFAULT_ROWS = {
    "boxscore": {
        "game_id": 1,
        "teamName": "Owls",
        "playerName": "Ada",
        "MP": "30:00",
        **dict.fromkeys(
            [
                "FG",
                "FGA",
                "FG3",
                "FG3A",
                "FT",
                "FTA",
                "TRB",
                "AST",
                "STL",
                "BLK",
                "TOV",
                "PF",
                "PTS",
            ],
            "0",
        ),
        "scrapedAt": NOON,
    },
    "player_info": {
        "playerName": "Ada",
        "From": "2015",
        "To": "2021",
        "birthDate": "March 4, 1990",
        "scrapedAt": NOON,
    },
    "games": {
        "game_id": 1,
        "seasonStartYear": 2020,
        "gameDate": date(2021, 1, 1),
        "homeTeam": "Owls",
        "awayTeam": "Elks",
        "pointsHome": 100,
        "pointsAway": 90,
        "isRegular": True,
        "scrapedAt": NOON,
    },
    "play_data": {
        "game_id": 1,
        "playNo": 1,
        "period": 1,
        "clock": "10:00",
        "teamName": "Owls",
        "loggedAt": NOON,
    },
    "salaries": {
        "playerName": "Ada",
        "seasonStartYear": 2020,
        "teamName": "Owls",
        "salary": "$1,000",
    },
    "coaches": {
        "coachName": "Cal",
        "teamName": "Owls",
        "coachType": "Head",
        "startDate": date(2020, 1, 1),
    },
}


def create_local_session() -> SparkSession:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, too short to benefit from the JVM's optimizing JIT compiler.
        # They share most generated code, so use a larger codegen cache.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("hooplake-tests", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sample_lake_path(size: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


def make_df(
    spark: SparkSession, rows: Iterable[tuple | Mapping], schema: str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(struct_type.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_raw_df(spark: SparkSession, table: str, *overrides: Mapping) -> DataFrame:
    """Build a raw table DataFrame with one row per mapping, each overriding the table's default values."""
    return make_df(
        spark, [DEFAULT_ROWS[table] | row for row in overrides], SCHEMAS[table]
    )


def deal(df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split a small DataFrame round-robin in random order, so even duplicate rows can land in different splits."""
    rows = tuples(df)
    random.Random(1).shuffle(rows)
    return [
        make_df(df.sparkSession, rows[offset::num_splits], df.schema.toDDL())
        for offset in range(num_splits)
    ]


def export_csv_delivery(tables: Mapping[str, DataFrame], output_dir: Path) -> str:
    """Export tables as a CSV delivery."""
    for table, df in tables.items():
        csv_write(df, f"{output_dir}/{table}.csv")
    return str(output_dir)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def make_crash_listener(
    prefix: str, seen_stages: list | None = None
) -> Callable[[str], None]:
    """Return a listener that records stages in `seen_stages` and crashes at the first one starting with `prefix`."""

    def on_stage(stage: str) -> None:
        if seen_stages is not None:
            seen_stages.append(stage)
        if stage.startswith(prefix):
            raise SimulatedCrash

    return on_stage


def list_data_files(directory: Path | str) -> dict[Path, int]:
    """Map each Spark part file under `directory` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without truncating its metadata."""
    explain_conf = {"spark.sql.maxMetadataStringLength": 10_000}
    with settings(df.sparkSession, explain_conf), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = spark.conf.getAll
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


def query_duckdb(lake: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against a lake's tables."""
    with duckdb.connect() as connection:
        for path in Path(lake).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def get_reference_rows(lake: str, query_name: str) -> list[SimpleNamespace]:
    """Run a named SQL definition in DuckDB and return its rows with columns as attributes."""
    return [
        SimpleNamespace(**row)
        for row in query_duckdb(lake, get_query_sql(query_name)).to_pylist()
    ]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first, so floating-point error cannot reorder rows."""
    exact_values = tuple(repr(value) for value in row if not isinstance(value, float))
    return exact_values, tuple(
        round(value, 6) for value in row if isinstance(value, float)
    )


def tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted deterministically by value."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True),
        key=_sort_key,
    )


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], rel_tol: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared within `rel_tol`."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=rel_tol, abs_tol=1e-12)
        return left == right

    actual_rows = tuples(actual)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        matches = row == expected_row or (
            len(row) == len(expected_row) and all(map(values_match, row, expected_row))
        )
        assert matches, f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, lake: str, sql: str) -> None:
    """Assert that the column names, types and rows match the result of running `sql` in DuckDB."""
    actual = df.toArrow()
    expected = query_duckdb(lake, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], actual.schema
    sort_keys = [(name, "ascending") for name in actual.column_names]
    if actual.sort_by(sort_keys).columns != expected.sort_by(sort_keys).columns:
        assert_rows(actual, tuples(expected))

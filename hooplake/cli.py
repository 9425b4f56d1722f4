"""Command-line interface. Each command is a function whose parameters define its arguments and options."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from hooplake.catalog import QUERIES
from hooplake.errors import JobError
from hooplake.jobs import ingest as ingest_job
from hooplake.jobs import refresh as refresh_job
from hooplake.jobs.compaction import compact_boxstats
from hooplake.jobs.dashboard import publish_charts
from hooplake.jobs.incremental import IncrementalBoxstats
from hooplake.jobs.load import (
    CREATE_MODE,
    OVERWRITE_MODE,
    append_boxstats,
    load_boxstats,
    read_boxstats,
)
from hooplake.jobs.quarantine import split_boxscore
from hooplake.jobs.upsert import upsert_boxscore
from hooplake.jobs.warehouse import WAREHOUSE_TABLE, load_warehouse
from hooplake.quality.changes import diff_snapshots
from hooplake.quality.totals import team_totals
from hooplake.session import build_session
from hooplake.sources.csv import csv_to_parquet
from hooplake.sources.jdbc import Database
from hooplake.sources.lake import read_lake, read_table, read_tables
from hooplake.sources.schemas import SCHEMAS
from hooplake.streaming.catalog import STREAMS

MAX_DISPLAY_ROWS = 40


def _get_write_mode(overwrite: bool) -> str:
    return OVERWRITE_MODE if overwrite else CREATE_MODE


def _report_stage(stage: str) -> None:
    print(f"stage reached: {stage}", file=sys.stderr)


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=40)


def convert(
    source: str,
    target: str | None = None,
    schema: str | None = None,
    infer: bool = False,
) -> None:
    """Convert a CSV file to Parquet, writing next to the source file by default.

    --schema is a lake table name or a DDL string like "a INT, b STRING". Without it, all columns are read as strings
    unless --infer enables schema inference.
    """
    print(
        csv_to_parquet(
            build_session(), source, SCHEMAS.get(schema, schema), target, infer=infer
        )
    )


def ingest(
    source: str, lake: str, run_id: str | None = None, by_pointer: bool = False
) -> None:
    """Publish the six CSV files in the source folder as the lake's new snapshot, or reject them all.

    Rerun to resume an interrupted ingest. With --run-id, rerunning a completed ingest is a no-op. --by-pointer
    publishes with a pointer swap, as on an object store, so the lake stays readable throughout.
    """
    ingest_job.ingest(
        build_session(),
        source,
        lake,
        run_id=run_id,
        by_pointer=by_pointer,
        on_stage=_report_stage,
    )


def load(lake: str, target: str, overwrite: bool = False) -> None:
    """Build the analysis table from the lake and write it as Parquet, partitioned by team."""
    load_boxstats(build_session(), lake, target, _get_write_mode(overwrite))


def append(lake: str, target: str) -> None:
    """Append a lake's box scores to the analysis table, joined with careers from that lake's player records."""
    append_boxstats(
        *read_tables(build_session(), lake, "boxscore", "player_info"), target
    )


def compact(target: str) -> None:
    """Compact the analysis table's small files and print the path to the replaced files. Rerun to resume."""
    print(compact_boxstats(build_session(), target, on_stage=_report_stage))


def refresh(source: str, lake: str, target: str, overwrite: bool = False) -> None:
    """Run the monthly refresh (ingest, then load) and show totals per team. Rerun to resume."""
    spark = build_session()
    refresh_job.refresh(
        spark, source, lake, target, _get_write_mode(overwrite), _report_stage
    )
    _write_or_show(
        team_totals(read_boxstats(spark, target)).orderBy("row_count", ascending=False)
    )


def warehouse(
    lake: str,
    database: str,
    source: str | None = None,
    table: str = WAREHOUSE_TABLE,
    create_options: str = "",
    overwrite: bool = False,
) -> None:
    """Load the analysis table into a SQL warehouse and verify the load, ingesting --source first if given.

    Connection settings are read from a JSON file to keep the password off the command line:
    {"url": "jdbc:...", "properties": {"user": "...", "password": "..."}, "connections": 8}
    """
    connection = Database(**json.loads(Path(database).read_text(encoding="utf-8")))
    options = {"table": table, "create_options": create_options, "overwrite": overwrite}
    spark = build_session()
    if source:
        totals = refresh_job.refresh_warehouse(
            spark, source, lake, connection, on_stage=_report_stage, **options
        )
    else:
        totals = load_warehouse(spark, lake, connection, **options)
    _write_or_show(totals.orderBy("row_count", ascending=False))


def dashboard(table: str, extracts: str) -> None:
    """Publish the four chart extracts from the stored analysis table."""
    publish_charts(read_boxstats(build_session(), table), extracts)


def increment(label: str, lake: str, target: str) -> None:
    """Incrementally update the analysis table from a lake containing only new rows. Idempotent per label."""
    spark = build_session()
    IncrementalBoxstats(spark, target).apply(
        label, *read_tables(spark, lake, "boxscore", "player_info")
    )


def upsert(lake: str, target: str) -> None:
    """Upsert a lake's box scores into the table of current lines, applying updates and deletes."""
    upsert_boxscore(read_table(build_session(), lake, "boxscore"), target)


def quarantine(lake: str, target: str, overwrite: bool = False) -> None:
    """Split the raw box scores into accepted rows and quarantined rows with their violation reasons."""
    split_boxscore(
        read_table(build_session(), lake, "boxscore"),
        target,
        _get_write_mode(overwrite),
    )


def changes(old_lake: str, new_lake: str, output: str | None = None) -> None:
    """Count the rows added and removed per table between two lake snapshots."""
    spark = build_session()
    _write_or_show(
        diff_snapshots(read_lake(spark, old_lake), read_lake(spark, new_lake)), output
    )


def stream(
    stream_name: str,
    landing: str,
    root: str,
    lake: str | None = None,
    every: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Run a streaming query on the files in <landing>/<table>, storing its checkpoint and tables under <root>.

    The query stops after processing all available data, unless --every sets a trigger interval such as "1 minute".
    """
    active_query = STREAMS[stream_name].follow(
        build_session(), landing, root, lake, every, file_format=file_format
    )
    active_query.awaitTermination()


def stream_result(stream_name: str, root: str, output: str | None = None) -> None:
    """Show a stream's current results, or write them in full to --output as plain Parquet."""
    _write_or_show(STREAMS[stream_name].read(build_session(), root), output)


def query(query_name: str, lake: str, output: str | None = None) -> None:
    """Run a query on the lake and show the first rows, or write the full result to --output as Parquet."""
    _write_or_show(QUERIES[query_name](build_session(), lake), output)


def queries() -> None:
    """List the available queries."""
    for name, query_func in QUERIES.items():
        print(f"{name:30}{_get_doc_summary(query_func)}")


COMMANDS = (
    convert,
    ingest,
    load,
    append,
    compact,
    refresh,
    warehouse,
    dashboard,
    increment,
    upsert,
    quarantine,
    changes,
    stream,
    stream_result,
    query,
    queries,
)
_CHOICES = {
    "query_name": QUERIES,
    "stream_name": STREAMS,
    "file_format": ("parquet", "csv"),
}


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hooplake", description="Basketball box scores on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(command), description=inspect.getdoc(command)
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            option = f"--{name.replace('_', '-')}"
            if parameter.default is parameter.empty:
                subparser.add_argument(name, choices=_CHOICES.get(name), metavar=name)
            elif parameter.default is False:
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(
                    option, choices=_CHOICES.get(name), default=parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if the job rejects its input or target, and 2 for a usage error."""
    args = vars(_build_parser().parse_args(argv))
    try:
        args.pop("command")(**args)
    except (JobError, AnalysisException) as exc:
        print(f"hooplake: {exc}", file=sys.stderr)
        return 1
    return 0

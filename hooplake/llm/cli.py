"""Command-line interface for the corpus operators, with one subcommand per query in `queries`."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from hooplake.errors import JobError
from hooplake.llm import queries
from hooplake.session import build_session

COMMANDS = (
    queries.quality_resampling,
    queries.language_model_scores,
    queries.line_dedup,
    queries.near_duplicate_components,
    queries.substring_dedup,
    queries.benchmark_contamination,
    queries.license_scan,
    queries.url_verdicts,
    queries.embedding_neighbors,
    queries.document_packing,
    queries.conversation_packing,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hooplake.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__,
            help=inspect.getdoc(query),
            description=inspect.getdoc(query),
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "lake", help="the folder that holds the tables, each as <table>.parquet"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result; without it, a few rows are shown",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one query. The exit code is 1 for an invalid input or output, and 2 for a usage error."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.query(build_session("hooplake-corpus"), args.lake)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()
    except (JobError, AnalysisException) as error:
        print(f"hooplake.llm: {error}", file=sys.stderr)
        return 1
    return 0

"""Joins box score lines to their game's result, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hooplake.operators.joins import build_key_range_filter, lookup_join, sharing_key
from hooplake.plans.boxscore import clean_boxscore
from hooplake.plans.games import select_by_side, home_margin
from hooplake.scratch import cached
from hooplake.sources.versioned import BatchTable
from hooplake.streaming.feeds import start_foreach_batch

MAX_HOURS_APART = 168

_LINE_SCHEMA = "game_id BIGINT, team STRING, player STRING, PTS INT"
_LINE_COLUMNS = ("game_id", "team", "player", "PTS", "scrapedAt")
_RESULT_COLUMNS = (
    "game_id",
    "game_date",
    "homeTeam",
    "awayTeam",
    "home_margin",
    "result_scraped_at",
)


def _pending_lines_table(root: str, results: DataFrame) -> BatchTable:
    """Open the table of lines that arrived before their result. Compaction evicts those with a match in `results`."""

    def filter_unmatched(lines: DataFrame) -> DataFrame:
        return lookup_join(
            lines,
            results.where(build_key_range_filter(lines, "game_id")),
            "game_id",
            "anti",
        )

    schema = f"{_LINE_SCHEMA}, scrapedAt TIMESTAMP_NTZ"
    return BatchTable(
        results.sparkSession,
        f"{root}/waiting",
        schema,
        sort_by="game_id",
        still_needed=filter_unmatched,
    )


def _results_table(spark: SparkSession, root: str) -> BatchTable:
    schema = """
        game_id BIGINT, game_date DATE, homeTeam STRING, awayTeam STRING, home_margin BIGINT,
        result_scraped_at TIMESTAMP_NTZ"""
    return BatchTable(spark, f"{root}/results", schema, sort_by="game_id")


def _pairs_table(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(
        spark, f"{root}/pairs", f"{_LINE_SCHEMA}, game_date DATE, margin BIGINT"
    )


def _join_lines_to_results(lines: DataFrame, results: DataFrame) -> DataFrame:
    tolerance = F.make_dt_interval(hours=F.lit(MAX_HOURS_APART))
    result_time = F.col("result_scraped_at")
    margin = F.col("home_margin")
    return (
        lookup_join(lines, results, "game_id", "inner")
        .where(
            F.col("scrapedAt").between(result_time - tolerance, result_time + tolerance)
        )
        .select(
            "game_id",
            "team",
            "player",
            "PTS",
            "game_date",
            select_by_side(margin, -margin).alias("margin"),
        )
    )


def start_lines_with_results(
    boxscore: DataFrame, games: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Append each line with its team's margin, if the line and result were scraped within a week of each other.

    A stream-stream join that drops no late match would have to keep every line in state forever. Since a game has
    only one result, a line is final once that is known, and only lines that arrive first need to be buffered.
    """
    incoming_lines = clean_boxscore(
        boxscore, counts=["PTS"], keep=["scrapedAt"]
    ).select(*_LINE_COLUMNS)
    incoming_results = games.withColumns(
        {
            "game_date": F.col("gameDate"),
            "home_margin": home_margin(),
            "result_scraped_at": F.col("scrapedAt"),
        }
    ).select(*_RESULT_COLUMNS)
    combined_stream = incoming_lines.withColumn("is_line", F.lit(True)).unionByName(
        incoming_results.withColumn("is_line", F.lit(False)), allowMissingColumns=True
    )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        results_table = _results_table(spark, root)
        with cached(batch_df), sharing_key(
            batch_df, "game_id"
        ) as filter_to_batch_games:
            lines = batch_df.where("is_line").select(*_LINE_COLUMNS)
            new_results = batch_df.where("NOT is_line").select(*_RESULT_COLUMNS)
            pending_table = _pending_lines_table(
                root, results_table.read().unionByName(new_results)
            )
            results = filter_to_batch_games(results_table.read()).unionByName(
                new_results
            )
            joined_df = _join_lines_to_results(lines, results).unionByName(
                _join_lines_to_results(
                    filter_to_batch_games(pending_table.read()), new_results
                )
            )
            # Commit order matters: each step reads only tables that the batch has not changed yet, so a replay
            # skips the committed steps and runs the remaining ones on the same input as before.
            _pairs_table(spark, root).apply(joined_df, batch_id)
            pending_table.apply(
                lookup_join(lines, results, "game_id", "anti"), batch_id
            )
            results_table.apply(new_results, batch_id)

    return start_foreach_batch(combined_stream, join_batch, root, every)


def read_lines_with_results(spark: SparkSession, root: str) -> DataFrame:
    """Read all lines joined to their results so far."""
    return _pairs_table(spark, root).read()


def read_pending_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the buffered lines: all those without a result, plus recently matched ones not yet evicted."""
    return _pending_lines_table(root, _results_table(spark, root).read()).read()

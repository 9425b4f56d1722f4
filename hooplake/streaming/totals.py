"""Streams that maintain aggregates incrementally. Each batch upserts only the aggregates it changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hooplake.jobs.upsert import resolve_latest_versions, get_latest_versions_table
from hooplake.operators.joins import sharing_key
from hooplake.plans.boxscore import (
    RAW_COLUMNS,
    clean_boxscore,
    parse_line_columns,
    has_played,
)
from hooplake.plans.metrics import player_metrics
from hooplake.scratch import cached
from hooplake.sources.versioned import BatchTable
from hooplake.streaming.feeds import start_foreach_batch


def _start_aggregate_upsert(
    aggregate_df: DataFrame, table: BatchTable, root: str, every: str | None
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregate into `table`. Replaying a batch is idempotent."""
    # Write one file per core; the state store's partitioning would produce many small files per batch.
    num_files = aggregate_df.sparkSession.sparkContext.defaultParallelism
    return start_foreach_batch(
        aggregate_df,
        lambda batch_df, _: table.apply(batch_df.repartition(num_files)),
        root,
        every,
        "update",
    )


def _player_metrics_table(spark: SparkSession, root: str) -> BatchTable:
    schema = "player STRING, games BIGINT, avg_points DOUBLE, made BIGINT, attempted BIGINT, accuracy DOUBLE"
    return BatchTable(spark, f"{root}/player_metrics", schema, keys=["player"])


def start_player_metrics(
    boxscore: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains each player's points per game and three-point accuracy."""
    table = _player_metrics_table(boxscore.sparkSession, root)
    return _start_aggregate_upsert(
        player_metrics(clean_boxscore(boxscore)), table, root, every
    )


def read_player_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Read the player metrics over all lines processed so far."""
    return _player_metrics_table(spark, root).read()


def weekly_scrape_counts(boxscore: DataFrame) -> DataFrame:
    """Count total, dropped, and retained but unparseable lines per team and scrape week (starting Monday)."""
    played = F.col("took_part")
    week_start = F.trunc(F.col("scrapedAt").cast("date"), "week")
    return (
        boxscore.select(
            *parse_line_columns(["PTS"]),
            week_start.alias("week_start"),
            has_played().alias("took_part"),
        )
        .groupBy("week_start", "team")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~played).alias("dropped"),
            F.count_if(played & F.isnull("minutes_played")).alias("no_minutes"),
            F.count_if(played & F.isnull("PTS")).alias("no_points"),
        )
    )


def _scrape_monitor_table(spark: SparkSession, root: str) -> BatchTable:
    schema = "week_start DATE, team STRING, line_count BIGINT, dropped BIGINT, no_minutes BIGINT, no_points BIGINT"
    return BatchTable(
        spark, f"{root}/scrape_monitor", schema, keys=["week_start", "team"]
    )


def start_scrape_monitor(
    boxscore: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains `weekly_scrape_counts`. Late rows count toward the week they were scraped."""
    return _start_aggregate_upsert(
        weekly_scrape_counts(boxscore),
        _scrape_monitor_table(boxscore.sparkSession, root),
        root,
        every,
    )


def read_scrape_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Read the weekly counts, including the current partial week."""
    return _scrape_monitor_table(spark, root).read()


def _team_totals_table(spark: SparkSession, root: str) -> BatchTable:
    """Open the team totals table, keyed by game only.

    A game's totals are replaced together, because a correction can remove all of a team's lines.
    """
    schema = "game_id BIGINT, team STRING, players BIGINT, points BIGINT, threes_made BIGINT, threes_attempted BIGINT"
    return BatchTable(spark, f"{root}/team_totals", schema, keys=["game_id"])


def _aggregate_team_totals(latest_versions: DataFrame) -> DataFrame:
    """Sum the active lines per game and team. A game whose lines were all retracted keeps rows with 0 players."""
    played = F.col("took_part")
    sum_columns = {"points": "PTS", "threes_made": "FG3", "threes_attempted": "FG3A"}
    return latest_versions.groupBy("game_id", "team").agg(
        F.count_if(played).alias("players"),
        *(
            F.sum(F.when(played, F.col(source_col))).alias(output_col)
            for output_col, source_col in sum_columns.items()
        ),
    )


def start_team_totals(
    boxscore: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains team totals per game, applying corrections and retractions from later scrapes.

    Each batch is upserted into a table of current lines, and its games' totals are recomputed from the merged lines.
    Both steps are idempotent, so a failure between them is safe.
    """

    def update_team_totals(batch_df: DataFrame, _: int) -> None:
        lines_table = get_latest_versions_table(batch_df.sparkSession, f"{root}/lines")
        with (
            sharing_key(batch_df, "game_id") as filter_to_batch_games,
            cached(
                resolve_latest_versions(
                    filter_to_batch_games(lines_table.history()), batch_df
                )
            ) as latest_versions,
        ):
            lines_table.apply(latest_versions.where("is_new"))
            _team_totals_table(batch_df.sparkSession, root).apply(
                _aggregate_team_totals(latest_versions)
            )

    return start_foreach_batch(
        boxscore.select(*RAW_COLUMNS, "scrapedAt"), update_team_totals, root, every
    )


def read_team_totals(spark: SparkSession, root: str) -> DataFrame:
    """Read the totals for every game and team with at least one active line."""
    return _team_totals_table(spark, root).read().where("players > 0")

"""Registry of streaming jobs by name, with their input tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hooplake.errors import InvalidArgument
from hooplake.sources.lake import read_table
from hooplake.streaming import lines, results, scoreboard, totals
from hooplake.streaming.feeds import read_file_stream


@dataclass(frozen=True)
class Stream:
    start: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]
    """Reads the stream's output from its root."""
    feeds: tuple[str, ...] = ("boxscore",)
    """The tables read as streaming sources."""
    fixed: str | None = None
    """The static table, if any, read from the lake."""

    def follow(
        self,
        spark: SparkSession,
        landing_dir: str,
        root: str,
        lake: str | None = None,
        every: str | None = None,
        **source_options,
    ) -> StreamingQuery:
        """Start the stream on files arriving under `<landing_dir>/<table>`."""
        if self.fixed and lake is None:
            raise InvalidArgument(f"this stream needs a lake that holds {self.fixed}")
        stream_dfs = [
            read_file_stream(spark, f"{landing_dir}/{table}", table, **source_options)
            for table in self.feeds
        ]
        static_dfs = [read_table(spark, lake, self.fixed)] if self.fixed else []
        return self.start(*stream_dfs, *static_dfs, root, every)


STREAMS = {
    "boxstats": Stream(lines.start_boxstats, lines.read_boxstats, fixed="player_info"),
    "distinct_lines": Stream(lines.start_distinct_lines, lines.read_distinct_lines),
    "player_metrics": Stream(totals.start_player_metrics, totals.read_player_metrics),
    "scrape_monitor": Stream(totals.start_scrape_monitor, totals.read_scrape_monitor),
    "team_totals": Stream(totals.start_team_totals, totals.read_team_totals),
    "lines_with_results": Stream(
        results.start_lines_with_results,
        results.read_lines_with_results,
        feeds=("boxscore", "games"),
    ),
    "scoreboard": Stream(
        scoreboard.start_scoreboard,
        scoreboard.read_scoreboard,
        feeds=("play_data",),
        fixed="games",
    ),
}

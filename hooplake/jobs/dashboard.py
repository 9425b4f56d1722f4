"""Dashboard datasets: one extract per chart, and a sample for desktop tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.operators.sampling import sample_per_group
from hooplake.parallel import run_in_parallel
from hooplake.plans import metrics
from hooplake.plans.boxscore import clean_boxscore
from hooplake.plans.boxstats import with_careers
from hooplake.plans.players import player_careers
from hooplake.scratch import materialize, temporary_scratch
from hooplake.sources.lake import read_tables
from hooplake.sources.parquet import CREATE_MODE, OVERWRITE_MODE, write_parquet

EXTRACT_SCHEMA = "chart STRING, label STRING, base BIGINT, metric DOUBLE"

# Maps each chart to the source columns for its label, base and metric.
CHARTS = {
    "avg_points_per_game": ("player", "games", "avg_points"),
    "three_point_accuracy": ("player", "attempted", "accuracy"),
    "career_duration_distribution": ("career_duration", "players", "players"),
    "age_breakdown": ("age_from", "players", "share"),
}


def _to_chart_extract(chart: str, df: DataFrame) -> DataFrame:
    """Project a chart's data onto the common extract schema."""
    label_col, base_col, metric_col = CHARTS[chart]
    return df.select(
        F.lit(chart).alias("chart"),
        F.col(label_col).cast("string").alias("label"),
        F.col(base_col).alias("base"),
        F.col(metric_col).cast("double").alias("metric"),
    )


def publish_charts(stats: DataFrame, extracts_dir: str) -> None:
    """Build each chart's extract from the stored analysis table and overwrite `<extracts_dir>/<chart>`.

    All charts use player-level metrics, so the table is scanned once and aggregated to one row per player.
    """
    spark = stats.sparkSession
    with temporary_scratch(spark):
        player_metrics = materialize(
            metrics.player_metrics(stats, "career_duration", "career_start_age")
        )
        chart_dfs = {
            "avg_points_per_game": player_metrics,
            "three_point_accuracy": player_metrics,
            "career_duration_distribution": metrics.career_duration_distribution(
                player_metrics
            ),
            "age_breakdown": metrics.age_breakdown(
                player_metrics, ["career_start_age"]
            ),
        }

        def write_extract(chart: str) -> None:
            write_parquet(
                _to_chart_extract(chart, chart_dfs[chart]),
                f"{extracts_dir}/{chart}",
                OVERWRITE_MODE,
            )

        run_in_parallel(spark, CHARTS, write_extract, at_once=len(CHARTS))


def read_charts(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Read all published chart extracts into a single DataFrame."""
    return spark.read.schema(EXTRACT_SCHEMA).parquet(
        *(f"{extracts_dir}/{chart}" for chart in CHARTS)
    )


def build_sample_extract(
    boxscore: DataFrame, player_info: DataFrame, per_team: int = 500, seed: int = 1
) -> DataFrame:
    """Build a stratified sample of the analysis table: `per_team` rows per team, each with its sampling `weight`.

    Each line matches at most one career, so sampling happens first and only the sampled lines are joined.
    """
    sampled_lines = sample_per_group(clean_boxscore(boxscore), "team", per_team, seed)
    sample = with_careers(sampled_lines, player_careers(player_info))
    return sample.select(
        *(name for name in sample.columns if name != "weight"), "weight"
    )


def write_sample_extract(
    spark: SparkSession, lake: str, target: str, mode: str = CREATE_MODE, **kwargs
) -> None:
    """Write the lake's sample extract as Parquet, forwarding `kwargs` to `build_sample_extract`."""
    write_parquet(
        build_sample_extract(
            *read_tables(spark, lake, "boxscore", "player_info"), **kwargs
        ),
        target,
        mode,
    )

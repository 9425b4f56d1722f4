"""Player record history across monthly refreshes, as a slowly changing dimension (SCD Type 2)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hooplake.operators.dedupe import dedupe_by_max
from hooplake.plans.players import RECORD_COLUMNS, parse_player_records
from hooplake.sources.parquet import CREATE_MODE, write_parquet

REFRESH_HOUR = 10


def first_refresh_after(scraped_at: Column) -> Column:
    """Return the first refresh date after `scraped_at`. Refreshes run at `REFRESH_HOUR` on the first of the month."""
    shifted_ts = scraped_at - F.make_dt_interval(hours=F.lit(REFRESH_HOUR))
    return F.add_months(F.trunc(shifted_ts.cast("date"), "month"), 1)


def build_career_history(player_info: DataFrame) -> DataFrame:
    """Return one row per player record version, with `valid_from` and `valid_to` refresh dates.

    The effective record is the running maximum, so a new version starts whenever a month's maximum exceeds
    all earlier ones. Deduplicating to one row per player and month first keeps the window partitions small.
    """
    records = parse_player_records(player_info, "scrapedAt").where(
        F.isnotnull("player")
    )
    records = records.withColumn("valid_from", first_refresh_after(F.col("scrapedAt")))
    monthly_records = dedupe_by_max(records, ["player", "valid_from"], RECORD_COLUMNS)

    player_window = Window.partitionBy("player").orderBy("valid_from")
    record = F.struct(*RECORD_COLUMNS)
    previous_max = F.max(record).over(
        player_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        monthly_records.withColumn("earlier_best", previous_max)
        .where(F.isnull("earlier_best") | (record > F.col("earlier_best")))
        .select(
            "player",
            F.row_number().over(player_window).alias("version"),
            "valid_from",
            F.lead("valid_from").over(player_window).alias("valid_to"),
            *RECORD_COLUMNS,
        )
    )


def write_career_history(
    player_info: DataFrame, target: str, mode: str = CREATE_MODE
) -> None:
    """Build the career history table and write it as Parquet."""
    write_parquet(build_career_history(player_info), target, mode)

"""Change detection between lake snapshots and between scraped versions of a box score line."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.functions.text import column_named
from hooplake.plans.boxscore import (
    COUNT_COLUMNS,
    LINE_KEY,
    VERSION_ORDER_COLUMNS,
    parse_line_versions,
)


def _fingerprint_rows(
    df: DataFrame, column_names: list[str], is_new: bool
) -> DataFrame:
    """Hash each row to 128 bits to reduce shuffle size. Null flags are included because xxhash64 skips nulls."""
    columns = [column_named(name) for name in column_names]
    hashes = (
        F.xxhash64(F.lit(salt), *columns, *map(F.isnull, columns)).alias(salt)
        for salt in ("high", "low")
    )
    return df.select(*hashes, F.lit(is_new).alias("is_new"))


def _diff_table(table: str, old: DataFrame, new: DataFrame) -> DataFrame:
    is_new = F.col("is_new")
    before = F.col("before")
    after = F.col("after")
    hashes = _fingerprint_rows(old, old.columns, is_new=False).union(
        _fingerprint_rows(new, old.columns, is_new=True)
    )
    counts = hashes.groupBy("high", "low").agg(
        F.count_if(~is_new).alias("before"), F.count_if(is_new).alias("after")
    )
    unchanged = F.least(before, after)
    metrics = {
        "kept_rows": unchanged,
        "added_rows": after - unchanged,
        "removed_rows": before - unchanged,
    }
    totals = (F.zeroifnull(F.sum(count)).alias(name) for name, count in metrics.items())
    return counts.agg(F.lit(table).alias("table_name"), *totals)


def diff_snapshots(
    old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the unchanged, added and removed rows per table between two snapshots, including duplicates.

    Each delivery is a full snapshot that should only add rows, so removed rows indicate a truncated scrape.
    """
    return reduce(
        DataFrame.unionByName,
        (_diff_table(table, old[table], new[table]) for table in old),
    )


def find_line_corrections(boxscore: DataFrame) -> DataFrame:
    """Return the box score lines that changed between their first and latest scrape, with the delay in days.

    `change` is `withdrawn` or `reinstated` if the versions disagree on whether the player played, and otherwise
    `corrected`. The delays show how long published stats must be treated as provisional.
    """
    version = F.struct(*VERSION_ORDER_COLUMNS)
    first_scrape_order = F.struct(
        F.lit("1970-01-01").cast("timestamp_ntz") - F.col("scrapedAt"), version
    )
    lines = parse_line_versions(boxscore).groupBy(*LINE_KEY)
    version_pairs = lines.agg(
        F.max_by(version, first_scrape_order).alias("first"),
        F.max(version).alias("latest"),
    )

    first, latest = F.col("first"), F.col("latest")
    old, new = (
        F.struct(*(line[name] for name in ("team", "minutes_played", *COUNT_COLUMNS)))
        for line in (first, latest)
    )
    change = (
        F.when(first["took_part"] & ~latest["took_part"], "withdrawn")
        .when(~first["took_part"] & latest["took_part"], "reinstated")
        .when(latest["took_part"] & (old != new), "corrected")
    )
    return version_pairs.select(
        *LINE_KEY,
        change.alias("change"),
        F.datediff(
            latest["scrapedAt"].cast("date"), first["scrapedAt"].cast("date")
        ).alias("days_later"),
        F.when(first["took_part"], first["PTS"]).alias("points_before"),
        F.when(latest["took_part"], latest["PTS"]).alias("points_after"),
    ).dropna(subset="change")

"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key in `order_by` order. Null is treated as a regular key value.

    Spark applies this filter both before the shuffle (a partial `WindowGroupLimit`) and after it, so each
    task shuffles at most one row per key regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).where("_position = 1").drop("_position")
    )


def dedupe_by_max(
    df: DataFrame, keys: Sequence[str], columns: Sequence[Column | str]
) -> DataFrame:
    """Keep the row with the greatest `columns` per key, compared lexicographically. Nulls rank lowest."""
    return dedupe_by_key(df, keys, [F.desc_nulls_last(column) for column in columns])

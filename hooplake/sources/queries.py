"""Standalone lake scan query."""

from pyspark.sql import DataFrame, SparkSession

from hooplake.sources import lake as lakes


def parquet_scan(spark: SparkSession, lake: str) -> DataFrame:
    """Read only the four raw `player_info` columns used to build careers."""
    return lakes.parquet_scan(
        spark, lake, "player_info", ["playerName", "From", "To", "birthDate"]
    )

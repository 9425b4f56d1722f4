"""Validates raw box score lines and splits them into accepted and quarantined rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.quality.rules import with_violation_reasons
from hooplake.sources.parquet import CREATE_MODE, write_parquet
from hooplake.sources.schemas import SCHEMAS

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def split_boxscore(boxscore: DataFrame, target: str, mode: str = CREATE_MODE) -> None:
    """Write every row whole to `<target>/verdict=accepted` or, with its reasons, `<target>/verdict=quarantine`.

    Both folders come from one scan and one commit, so no row can land in both or in neither.
    """
    verdict = F.when(F.col("reasons") == "", ACCEPTED).otherwise(QUARANTINE)
    write_parquet(
        with_violation_reasons(boxscore).withColumn("verdict", verdict),
        target,
        mode,
        partitionBy="verdict",
    )


def read_split(spark: SparkSession, target: str, verdict: str) -> DataFrame:
    """Read the rows for `verdict`. The partition directory does not exist if no rows were written to it."""
    df = spark.read.schema(
        f"{SCHEMAS['boxscore']}, reasons STRING, verdict STRING"
    ).parquet(target)
    return df.where(F.col("verdict") == verdict).drop("verdict")

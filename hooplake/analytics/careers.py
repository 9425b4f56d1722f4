"""Survival analysis of career duration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hooplake.functions.numbers import band_start
from hooplake.plans.players import player_careers


def estimate_career_survival(
    player_info: DataFrame, bucket_width: int = 5
) -> DataFrame:
    """Estimate Kaplan-Meier survival curves of career duration for each starting-age bucket.

    A career that reaches the latest year on record is right-censored: it is at risk for its observed duration
    but does not count as ended. The windows run over counts per bucket and duration, not over player rows.
    """
    careers = player_careers(player_info).where(
        "player IS NOT NULL AND career_start_age IS NOT NULL AND career_duration >= 0"
    )
    is_censored = F.col("is_running")
    counts = (
        careers.withColumn(
            "is_running",
            F.col("career_end") == careers.agg(F.max("career_end")).scalar(),
        )
        .groupBy(
            band_start(F.col("career_start_age"), bucket_width).alias("age_from"),
            "career_duration",
        )
        .agg(
            F.count_if(~is_censored).alias("ended"),
            F.count_if(is_censored).alias("running"),
        )
    )
    age_window = Window.partitionBy("age_from")
    at_risk = F.sum(F.col("ended") + F.col("running")).over(
        age_window.orderBy(F.desc("career_duration"))
    )
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        age_window.orderBy("career_duration")
    )
    return counts.withColumn("at_risk", at_risk).select(
        "age_from",
        "career_duration",
        "at_risk",
        "ended",
        "running",
        survival.alias("survival"),
    )

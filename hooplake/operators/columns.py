"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent downstream steps from recomputing it.

    Predicate pushdown inlines a column's expression into every filter on it, but a generator acts as a barrier.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))

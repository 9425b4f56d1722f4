"""Helpers for creating, copying and inspecting Spark sessions."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Static settings that cannot be changed after Spark starts.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the cluster configuration can override.
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets AQE use a shuffled hash join when a dimension's partitions are small, avoiding a sort of the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Per-player streaming state can exceed the heap, so store it on disk with RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "hooplake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session from `settings` and the `spark-submit` configuration, applying defaults for unset keys.

    The defaults only affect performance. The library gives the same results on any session, regardless of its
    time zone or ANSI mode.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_CONFIG, **(settings or {})})
        .getOrCreate()
    )
    for key in _DEFAULT_CONFIG.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, _DEFAULT_CONFIG[key])
    return spark


def copy_session(spark: SparkSession) -> SparkSession:
    """Return a new session with an independent copy of the configuration of `spark`."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Spark rejects changes to static settings, which both sessions already share.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Bind `df` to `session` so that it is evaluated with that session's configuration."""
    return session.createDataFrame([], df.schema).limit(0).union(df)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"

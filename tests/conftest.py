from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hooplake.operators.skew import MAX_GROUP_ROWS_SETTING
from hooplake.sources.schemas import TABLES
from tests.awkward import write_edge_case_lake
from tests.support import (
    export_csv_delivery,
    create_local_session,
    make_raw_df,
    sample_lake_path,
    settings,
)

# Forces small tables through the large-table code paths, with non-default session settings.
STRESS_CONFIG = {
    MAX_GROUP_ROWS_SETTING: 12,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.ansi.enabled": False,
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return create_local_session()


@pytest.fixture(scope="session")
def awkward_lake(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    root = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_lake(spark, root)
    return root


@pytest.fixture(scope="session")
def small_delivery(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Create a CSV delivery with one default row per table."""
    return export_csv_delivery(
        {table: make_raw_df(spark, table, {}) for table in TABLES},
        tmp_path_factory.mktemp("small"),
    )


@pytest.fixture(params=["sample", "awkward", "awkward-strained"])
def lake(
    request: pytest.FixtureRequest, spark: SparkSession, awkward_lake: str
) -> Iterator[str]:
    """Run a test on sample data, on edge-case data, and on edge-case data with every key treated as skewed."""
    with settings(spark, STRESS_CONFIG if request.param == "awkward-strained" else {}):
        yield sample_lake_path("sf0.01") if request.param == "sample" else awkward_lake

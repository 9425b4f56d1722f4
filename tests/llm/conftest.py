from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hooplake.llm import blocks, prefix_filter, substring_dedup, verification
from tests.conftest import STRESS_CONFIG
from tests.support import settings


@pytest.fixture(params=["usual", "strained"])
def any_scale(
    request: pytest.FixtureRequest, spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Run a test with default limits, and with limits so low that a few documents trigger large-corpus code paths."""
    is_stress_run = request.param == "strained"
    if is_stress_run:
        monkeypatch.setattr(blocks, "BLOCK_BYTES", 2500)
        monkeypatch.setattr(blocks, "FAN_OUT_BITS", 2)
        monkeypatch.setattr(prefix_filter, "MAX_SCREENED_COUNT", 25)
        monkeypatch.setattr(verification, "SLICE_SETS", 6)
        monkeypatch.setattr(substring_dedup, "SHARD_WINDOWS", 50)
    with settings(spark, STRESS_CONFIG if is_stress_run else {}):
        yield

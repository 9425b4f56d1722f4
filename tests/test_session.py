"""Tests that Spark sessions preserve user configuration."""

from hooplake.operators.skew import (
    MAX_GROUP_ROWS_SETTING,
    get_max_group_rows,
    get_shuffle_partitions,
)
from hooplake.session import build_session, copy_session
from tests.support import settings


def test_defaults_do_not_override_existing_settings(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert build_session().conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


def test_copied_session_inherits_modifiable_settings(spark):
    # Calling build_session on a running session also records static settings that can no longer take effect.
    build_session(settings={"spark.executor.memory": "3g"})
    with settings(
        spark, {MAX_GROUP_ROWS_SETTING: 7, "spark.sql.shuffle.partitions": 3}
    ):
        copied_session = copy_session(spark)
    assert (
        get_max_group_rows(copied_session),
        get_shuffle_partitions(copied_session),
    ) == (7, 3)
    assert get_shuffle_partitions(spark) != 3

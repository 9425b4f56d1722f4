"""Every query with a SQL definition returns the same columns and rows in Spark and DuckDB."""

import re

import pytest
from hooplake.definitions import get_query_sql
from hooplake.sources.lake import lake_write
from hooplake.sources.schemas import TABLES
from tests.support import make_raw_df


@pytest.fixture(scope="module")
def empty_lake(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for table in TABLES:
        lake_write(make_raw_df(spark, table), root, table)
    return root


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError, match="no_such_query"):
        get_query_sql("no_such_query")

import pytest

from hooplake.llm import sparse_join
from hooplake.llm.sparse_join import join_with_prefilter, might_contain
from tests.support import assert_rows, get_physical_plan, tuples


@pytest.mark.parametrize(
    "max_words", [1 << 21, 2, 1], ids=["roomy filter", "crowded filter", "no filter"]
)
@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
def test_prefiltered_join_matches_regular_join(spark, monkeypatch, max_words, how):
    monkeypatch.setattr(sparse_join, "MAX_FILTER_WORDS", max_words)
    left_df = spark.range(-500, 500).toDF("row")
    right_df = spark.range(0, 1000, 10).selectExpr("id AS row", "1 AS found")
    joined = join_with_prefilter(left_df, right_df, how)
    assert "Sort" not in get_physical_plan(joined)
    assert_rows(joined, tuples(left_df.join(right_df, "row", how)))


def test_prefilter_has_low_false_positive_rate(spark):
    assert (
        1000
        <= spark.range(20_000)
        .toDF("row")
        .where(might_contain(spark.range(1000).toDF("row")))
        .count()
        < 2000
    )

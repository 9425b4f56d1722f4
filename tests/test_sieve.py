"""Tests for the hash prefilters, which allow false positives but never false negatives."""

import pytest

from hooplake.operators import sieve
from tests.support import assert_rows, make_df, tuples

# Rows that differ only in the position of a null have the same hash.
EDGE_CASE_ROWS = [
    ("a", None),
    (None, "a"),
    (None, None),
    (None, None),
    ("", None),
    ("7", "x"),
    ("7", "x"),
]
ROWS = [*EDGE_CASE_ROWS, *((str(i), "x") for i in range(300))]
SCHEMA = "name STRING, note STRING"


def test_only_rows_with_repeated_hash_are_duplicate_candidates(spark):
    candidate_rows, unique_rows = map(
        tuples, sieve.split_candidate_duplicates(make_df(spark, ROWS, SCHEMA))
    )
    assert len(candidate_rows) == 7 and len(unique_rows) == len(ROWS) - 7
    assert all(ROWS.count(row) == 1 for row in unique_rows)


@pytest.mark.parametrize("words", [1, sieve.MASK_WORDS])
def test_distinct_rows_is_exact_regardless_of_bitmask_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "MASK_WORDS", words)
    assert_rows(
        sieve.distinct_rows(make_df(spark, ROWS + ROWS[100:150], SCHEMA)), set(ROWS)
    )


def test_candidate_matches_handle_null_keys_and_mixed_key_types(spark):
    df = make_df(spark, [(None,), *((i,) for i in range(100))], "key BIGINT")
    candidate_df, unmatched_df = sieve.split_candidate_matches(
        df, make_df(spark, [(None,), (7,), (7,)], "key BIGINT"), ["key"]
    )
    assert_rows(candidate_df, [(None,), (7,)])
    assert unmatched_df.count() == 99
    assert (7,) in tuples(
        sieve.split_candidate_matches(df, make_df(spark, [(7,)], "key INT"), ["key"])[0]
    )

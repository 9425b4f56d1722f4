"""Joins that keep partitions balanced when join keys are skewed."""

import heapq
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.scratch import cached

MAX_RANGES = 8
_MAX_SPANS = 30_000


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join `facts` to `dimension` on identically named keys, with the fact columns first in the result.

    `how` is `left`, `inner`, `semi` or `anti`. Null keys never match unless `match_nulls` is set.

    No join hints are used: Spark broadcasts a dimension below the broadcast threshold, and otherwise shuffles
    both sides and splits skewed partitions. AQE only splits them if both sides come directly from their own
    shuffles and the next step doesn't reuse the join's partitioning, so grouping by the join key just before
    or after the join would silently disable it. Null-safe equality partitions on derived expressions that no
    adjacent step shares, so the skew join optimization always applies.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not match_nulls:
        dimension = dimension.dropna(subset=keys)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return facts.join(
        dimension.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a range predicate for Parquet pushdown that covers every non-null value of the integer `key` in `df`.

    Uses up to `MAX_RANGES` ranges, split at the largest gaps, so a single outlier doesn't create an overly wide range.
    """
    for shift in range(0, 64, 8):
        spans_df = (
            df.dropna(subset=key)
            .groupBy(F.shiftright(key, shift))
            .agg(F.min(key), F.max(key))
        )
        spans = sorted(
            (low, high) for _, low, high in spans_df.limit(_MAX_SPANS + 1).collect()
        )
        if len(spans) <= _MAX_SPANS:
            break
    split_indices = heapq.nlargest(
        MAX_RANGES - 1, range(1, len(spans)), lambda i: spans[i][0] - spans[i - 1][1]
    )
    ranges = pairwise(sorted({0, *split_indices, len(spans)}))
    return reduce(
        or_,
        (
            F.col(key).between(spans[start][0], spans[stop - 1][1])
            for start, stop in ranges
        ),
        F.lit(False),
    )


@contextmanager
def sharing_key(
    batch: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that filters a large stored table to the values of `key` in `batch`.

    The `build_key_range_filter` predicate is pushed down to the Parquet scan to skip non-matching row groups and pages.
    """
    with cached(batch.select(key).distinct()) as batch_keys:
        range_filter = build_key_range_filter(batch_keys, key)
        yield lambda df: lookup_join(df.where(range_filter), batch_keys, key, "semi")

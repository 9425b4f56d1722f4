"""Grouped transformations that share a single shuffle, with separate handling for skewed keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from hooplake.operators.joins import lookup_join
from hooplake.operators.skew import memory_bounded_partition_count, find_straggler_keys
from hooplake.scratch import materialize

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Groups:
    """A DataFrame split into non-skewed and skewed groups, with the same transformations applied to both.

    Non-skewed groups (`ordinary`) are partitioned by key, so later aggregations and windows that include the
    key need no further shuffle. Skewed groups (`crowded`) are too large for one task, so they stay distributed
    and each step shuffles them by its own finer-grained keys. The split affects only partitioning, not results.
    """

    ordinary: DataFrame
    crowded: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], counted_in: DataFrame | None = None
    ) -> "Groups":
        """Split `df` by group size. Pass `counted_in` to measure the sizes on a table that is cheaper to scan."""
        return cls.split(
            df,
            keys,
            find_straggler_keys(df if counted_in is None else counted_in, keys),
        )

    @classmethod
    def bounded(
        cls, df: DataFrame, keys: Sequence[str], counted_in: DataFrame | None = None
    ) -> "Groups":
        """Split like `of`, but bound the partition size for steps that sort or hash all rows."""
        sizing_df = df if counted_in is None else counted_in
        return cls.split(
            df,
            keys,
            find_straggler_keys(sizing_df, keys),
            memory_bounded_partition_count(sizing_df),
        )

    @classmethod
    def split(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        skewed_keys: DataFrame | None,
        num_partitions: int | None = None,
    ) -> "Groups":
        """Split `df` by whether each row's key is in `skewed_keys`, as returned by `find_skewed_keys`.

        If any keys are skewed, the rows are materialized so the two parts don't repeat upstream scans, parsing
        and joins.
        """
        repartition_args = [num_partitions, *keys] if num_partitions else keys
        if skewed_keys is None:
            return cls(df.repartition(*repartition_args))
        flagged_df = materialize(lookup_join(df, skewed_keys, keys, match_nulls=True))
        ordinary_df, skewed_df = (
            flagged_df.where(f"group_rows IS {test}").drop("group_rows")
            for test in ("NULL", "NOT NULL")
        )
        return cls(ordinary_df.repartition(*repartition_args), skewed_df)

    def transform(self, step: Step, if_crowded: Step | None = None) -> "Groups":
        """Apply a `step` that processes each group independently.

        If `step` needs a whole group in one task, pass a skew-safe variant as `if_crowded`.
        """
        return Groups(
            step(self.ordinary),
            None if self.crowded is None else (if_crowded or step)(self.crowded),
        )

    def select(self, *columns: Column | str) -> "Groups":
        return self.transform(lambda df: df.select(*columns))

    def where(self, condition: Column | str) -> "Groups":
        return self.transform(lambda df: df.where(condition))

    def aggregate(self, keys: Sequence[Column | str], *aggregates: Column) -> "Groups":
        """Aggregate by `keys`, which must include the key used for the split."""
        return self.transform(lambda df: df.groupBy(*keys).agg(*aggregates))

    def rows(self) -> DataFrame:
        """Union the non-skewed and skewed parts into a single DataFrame."""
        return (
            self.ordinary
            if self.crowded is None
            else self.ordinary.unionByName(self.crowded)
        )

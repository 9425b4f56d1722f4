"""Skew-resistant running aggregates over ordered groups.

A window sends all rows for a key to one task. That is the cheapest plan for non-skewed keys, but it doesn't
scale to a key with billions of rows. Skewed keys are instead range-partitioned into evenly sized slices. Each
slice is scanned independently, then merged with the aggregate of the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hooplake.operators.groups import Groups
from hooplake.operators.joins import lookup_join
from hooplake.operators.skew import get_shuffle_partitions
from hooplake.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over an ordered sequence. Nulls are ignored."""

    value: Column
    accumulate: Callable[[Column], Column]
    """The window function."""
    summarize: Callable[[Column, Column], Column]
    """The equivalent aggregate over a whole unordered slice, given each row's value and sort key."""
    merge: Callable[[Column, Column], Column]
    """Merges the partial results of earlier and later rows."""
    include_current: bool

    def along(self, window: WindowSpec) -> Column:
        frame_end = Window.currentRow if self.include_current else -1
        return self.accumulate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_sum(value: Column, include_current: bool = True) -> RunningAggregate:
    """Return a cumulative sum, which is null until the first non-null value."""
    return RunningAggregate(
        value,
        accumulate=F.sum,
        summarize=lambda values, _: F.sum(values),
        merge=lambda earlier, later: F.coalesce(earlier + later, earlier, later),
        include_current=include_current,
    )


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Return a cumulative count of rows matching `condition`, or the 1-based row number if it is omitted."""
    return running_sum(
        F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    )


def preceding_max(value: Column) -> RunningAggregate:
    """Return the maximum value before the current row."""
    return RunningAggregate(
        value,
        accumulate=F.max,
        summarize=lambda values, _: F.max(values),
        merge=F.greatest,
        include_current=False,
    )


def previous_non_null(value: Column) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(
        value,
        accumulate=lambda values: F.last(values, ignorenulls=True),
        summarize=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        merge=lambda earlier, later: F.coalesce(later, earlier),
        include_current=False,
    )


def with_running_aggregates(
    groups: Groups,
    keys: Sequence[str],
    order_by: Sequence[str],
    *steps: Mapping[str, RunningAggregate],
) -> Groups:
    """Add each step's running aggregates as new columns. A step may reference columns from earlier steps.

    Rows are partitioned by `keys`, which must include the key of `groups`, and sorted ascending by `order_by`,
    which must have no ties.
    """
    return groups.transform(
        lambda df: _scan_single_window(df, keys, order_by, steps),
        if_crowded=lambda df: _scan_range_partitioned(df, keys, order_by, steps),
    )


def _scan_single_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Sequence[Mapping[str, RunningAggregate]],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    for step in steps:
        df = df.withColumns({name: agg.along(window) for name, agg in step.items()})
    return df


def _scan_range_partitioned(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Sequence[Mapping[str, RunningAggregate]],
) -> DataFrame:
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # Range boundaries are sampled, so materialize the slices to keep them consistent across later passes.
    df = materialize(
        df.repartitionByRange(num_partitions, *keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    slice_key = ["_range", *keys]
    slice_window = Window.partitionBy(*slice_key).orderBy(*order_by)
    for step in steps:
        columns = {
            name: agg.merge(F.col("_carried")[name], agg.along(slice_window))
            for name, agg in step.items()
        }
        with_offsets = lookup_join(
            df,
            _compute_slice_offsets(df, keys, order_by, step),
            slice_key,
            match_nulls=True,
        )
        df = (
            with_offsets.repartitionById(num_partitions, "_range")
            .withColumns(columns)
            .drop("_carried")
        )
    return df.drop("_range")


def _compute_slice_offsets(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    step: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute each slice's offset: the aggregate of all preceding slices with the same key.

    There is one slice per skewed key plus one per range boundary. Both are bounded, so the result is broadcast.
    """
    sort_key = F.struct(*order_by)
    summaries = df.groupBy(*keys, "_range").agg(
        *(agg.summarize(agg.value, sort_key).alias(name) for name, agg in step.items())
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        agg.accumulate(F.col(name)).over(preceding_slices).alias(name)
        for name, agg in step.items()
    )
    return F.broadcast(
        summaries.select(*keys, "_range", F.struct(*offsets).alias("_carried"))
    )


@dataclass(frozen=True)
class PrecedingTotal:
    """The sum of `column` over all earlier dates, or over a lookback of `days` if set; 0 if there are no values."""

    column: str
    days: int | None = None


def with_preceding_totals(
    groups: Groups,
    keys: Sequence[str],
    date_col: str,
    totals: Mapping[str, PrecedingTotal],
) -> Groups:
    """Add `totals` over rows with the same `keys` and a strictly earlier `date_col`.

    Skewed groups are pre-aggregated to one row per date, so their window size is bounded by the number of dates.
    """
    date_window = Window.partitionBy(*keys).orderBy("_day")

    def cumulative_sum(column: str, lag_days: int) -> Column:
        return F.coalesce(
            F.sum(column).over(
                date_window.rangeBetween(Window.unboundedPreceding, -lag_days)
            ),
            F.lit(0),
        )

    # Subtract cumulative sums: an expanding frame costs one addition per row, while a sliding one is recomputed.
    sums = {
        name: cumulative_sum(total.column, 1)
        - (cumulative_sum(total.column, total.days + 1) if total.days else 0)
        for name, total in totals.items()
    }

    def add_totals(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_day", F.unix_date(date_col).cast("bigint"))
            .withColumns(sums)
            .drop("_day")
        )

    def add_preaggregated_totals(df: DataFrame) -> DataFrame:
        columns = sorted({total.column for total in totals.values()})
        daily_df = df.groupBy(*keys, date_col).agg(
            *(F.sum(column).alias(column) for column in columns)
        )
        return lookup_join(
            df, add_totals(daily_df).drop(*columns), [*keys, date_col], match_nulls=True
        )

    return groups.transform(add_totals, if_crowded=add_preaggregated_totals)


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    window_size: int,
    aggregates: Mapping[str, Column],
    block_size: int,
) -> DataFrame:
    """Add `aggregates` over each row and the `window_size - 1` preceding rows.

    `row_number_col` numbers the rows within each key. Each key is processed in blocks of `block_size` rows, with
    a block's trailing rows replicated into the next. Input already partitioned by `keys` is not shuffled again.
    """
    block_size = max(block_size, window_size)
    primary_block = F.expr(f"`{row_number_col}` div {block_size}")
    last_block = F.expr(f"(`{row_number_col}` + {window_size - 1}) div {block_size}")
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(row_number_col)
        .rowsBetween(1 - window_size, Window.currentRow)
    )
    return (
        df.withColumn("_block", F.explode(F.sequence(primary_block, last_block)))
        .withColumns({name: agg.over(window) for name, agg in aggregates.items()})
        .where(F.col("_block") == primary_block)
        .drop("_block")
    )

"""Points for and against each five-player lineup.

Replaying events sequentially would require a whole period in one task. Instead, running sums track which
players are on the floor, how many there are, and the current stint (the `unit` column): an interval in which
a team's five-player lineup is unchanged. Stints and points are accumulated backwards from the end of the
period, where both counts are 0, so no end-of-period sentinel row is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.operators.groups import Groups
from hooplake.operators.sequences import (
    previous_non_null,
    running_count,
    running_sum,
    with_running_aggregates,
)
from hooplake.operators.skew import get_max_group_rows, get_shuffle_partitions
from hooplake.plans.plays import events_by_game
from hooplake.scratch import materialize

LINEUP_SIZE = 5

_PERIOD_KEYS = ["game_id", "period"]
_TEAM_PERIOD_KEYS = [*_PERIOD_KEYS, "team"]


def _extract_lineup_events(events: DataFrame) -> DataFrame:
    """Extract scoring, exit (`is_on` 0) and entry (`is_on` 1) events. A substitution becomes an exit, then an entry."""
    kind, is_exit = F.col("kind"), F.col("is_exit")
    exit_flags = F.when(kind == "substitution", F.lit([True, False])).otherwise(
        F.lit([False])
    )
    event_order = 2 * F.col("play_no").cast("bigint") - is_exit.cast("int")
    return (
        events.withColumn("is_exit", F.explode(exit_flags))
        .select(
            *_TEAM_PERIOD_KEYS,
            event_order.alias("moment"),
            (-event_order).alias("countdown"),
            F.when(is_exit, F.col("other_player"))
            .otherwise(F.col("player"))
            .alias("player"),
            F.when(kind.isin("start", "substitution"), (~is_exit).cast("int")).alias(
                "is_on"
            ),
            "points",
        )
        .where("is_on IS NOT NULL OR points > 0")
    )


def _is_stint_start() -> Column:
    return (F.col("change") != 0) & (F.col("on_floor") == LINEUP_SIZE)


def _is_stint_end() -> Column:
    return (F.col("change") != 0) & (F.col("on_floor") - F.col("change") == LINEUP_SIZE)


def _track_lineup_state(events: Groups) -> Groups:
    """Add each event's `change` in lineup size, the resulting size, and the points and stints remaining in the period."""
    change = F.zeroifnull(F.col("is_on") - F.zeroifnull("was_on"))
    player_steps = {"was_on": previous_non_null(F.col("is_on"))}, {
        "spell": running_count(change == 1)
    }
    events = with_running_aggregates(
        events, [*_TEAM_PERIOD_KEYS, "player"], ["moment"], *player_steps
    ).select("*", change.alias("change"))
    events = with_running_aggregates(
        events,
        _TEAM_PERIOD_KEYS,
        ["moment"],
        {"on_floor": running_sum(F.col("change"))},
    )
    events = with_running_aggregates(
        events,
        _TEAM_PERIOD_KEYS,
        ["countdown"],
        {"units_to_come": running_count(_is_stint_start())},
    )
    return with_running_aggregates(
        events,
        _PERIOD_KEYS,
        ["countdown"],
        {"points_to_come": running_sum(F.col("points"))},
    )


def _aggregate_stint_points(lineup_state: DataFrame) -> DataFrame:
    """Sum the team's own points and both teams' combined points per stint, dropping scoreless stints."""
    is_start = _is_stint_start()
    is_end = _is_stint_end()
    remaining_points = F.col("points_to_come")
    return (
        lineup_state.where((F.col("on_floor") == LINEUP_SIZE) | is_end)
        .groupBy(
            *_TEAM_PERIOD_KEYS,
            (F.col("units_to_come") + (~is_start).cast("int")).alias("unit"),
        )
        .agg(
            F.sum("points").alias("own"),
            F.sum(
                F.when(is_start, remaining_points).when(is_end, -remaining_points)
            ).alias("scored"),
        )
        .where("scored > 0")
    )


def _build_stint_lineups(lineup_state: DataFrame) -> DataFrame:
    """Build each stint's five-player lineup. A player belongs to every stint that starts between their entry and exit."""
    spark = lineup_state.sparkSession
    change = F.col("change")
    remaining_stints = F.col("units_to_come")
    player_intervals = (
        lineup_state.where(change != 0)
        .groupBy(*_TEAM_PERIOD_KEYS, "player", "spell")
        .agg(
            (F.zeroifnull(F.max(F.when(change < 0, remaining_stints))) + 1).alias(
                "low"
            ),
            F.max(F.when(change > 0, remaining_stints)).alias("high"),
        )
        .where("low <= high")
    )
    # Explode stint ranges in blocks to bound task size, even when an interval spans millions of stints.
    block_size = get_max_group_rows(spark)
    block = F.col("block")
    block_ids = F.sequence(
        F.expr(f"low div {block_size}"), F.expr(f"high div {block_size}")
    )
    stint_ids = F.sequence(
        F.greatest("low", block * block_size),
        F.least("high", (block + 1) * block_size - 1),
    )
    return (
        player_intervals.withColumn("block", F.explode(block_ids))
        .repartition(get_shuffle_partitions(spark), *_TEAM_PERIOD_KEYS, "block")
        .withColumn("unit", F.explode(stint_ids))
        .groupBy(*_TEAM_PERIOD_KEYS, "block", "unit")
        .agg(
            F.array_join(F.sort_array(F.collect_list("player")), " | ").alias("lineup")
        )
    )


def compute_lineup_plus_minus(play_data: DataFrame) -> DataFrame:
    """Compute points scored and conceded by each lineup. Lineups without exactly five players are excluded."""
    events = events_by_game(
        play_data.dropna(subset="period"),
        kinds=["shot", "free_throw", "start", "substitution"],
    )
    events_with_state = _track_lineup_state(
        events.transform(_extract_lineup_events)
    ).rows()
    lineup_state = materialize(
        events_with_state.drop("moment", "countdown", "is_on", "was_on")
    )
    points_for = F.sum("own")
    points_against = F.sum(F.col("scored") - F.col("own"))
    return (
        _aggregate_stint_points(lineup_state)
        .join(_build_stint_lineups(lineup_state), [*_TEAM_PERIOD_KEYS, "unit"])
        .groupBy("team", "lineup")
        .agg(
            F.count_distinct("game_id").alias("games"),
            points_for.alias("points_for"),
            points_against.alias("points_against"),
            (points_for - points_against).alias("plus_minus"),
        )
    )

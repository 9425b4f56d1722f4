"""Tests for the play parser on synthetic descriptions that match several patterns or almost match one."""

import random

from hooplake.definitions import get_query_sql
from hooplake.plans.plays import play_events
from hooplake.sources.lake import lake_write
from hooplake.sources.schemas import TABLES
from tests.support import assert_matches_sql, assert_rows, make_raw_df

DESCRIPTION_FRAGMENTS = [
    *("A", "Zoé-3", "🏀", " ", "\n", ")", " ft", " (assist by ", " (assist by B)"),
    *(
        " makes 3-pt shot from 25 ft",
        " misses 2-pt shot from 004 ft",
        " makes 2-pt shot from 1000 ft",
    ),
    *(
        " makes free throw",
        " misses free throw",
        " starts the period",
        " enters for ",
        " enters for",
    ),
    *("Rebound by ", "Turnover by ", "Foul by "),
]


def _create_plays_df(spark, descriptions):
    return make_raw_df(
        spark,
        "play_data",
        *({"playNo": i, "description": text} for i, text in enumerate(descriptions)),
    )


def test_parser_prefers_first_pattern_and_shortest_name(spark):
    events = {
        "A makes 3-pt shot from 25 ft (assist by B (Jr.))": (
            "shot",
            "A",
            "B (Jr.)",
            3,
            25,
            3,
        ),
        "A enters for B misses 2-pt shot from 4 ft": (
            "shot",
            "A enters for B",
            None,
            2,
            4,
            0,
        ),
        "Foul by A makes free throw": ("free_throw", "Foul by A", None, 1, None, 1),
        "A enters for B enters for C": (
            "substitution",
            "A",
            "B enters for C",
            None,
            None,
            0,
        ),
        "Rebound by  A": ("rebound", " A", None, None, None, 0),
        " makes free throw": ("other", None, None, None, None, 0),
        None: ("other", None, None, None, None, 0),
    }
    result = play_events(_create_plays_df(spark, events)).select(
        "kind", "player", "other_player", "shot_value", "feet", "points"
    )
    assert_rows(result, events.values())


def test_parser_matches_reference_sql_on_fuzzed_descriptions(spark, tmp_path):
    rng = random.Random(1)
    plays = _create_plays_df(
        spark,
        (
            "".join(rng.choices(DESCRIPTION_FRAGMENTS, k=rng.randint(1, 5)))
            for _ in range(20_000)
        ),
    )
    for table in TABLES:
        lake_write(
            plays if table == "play_data" else make_raw_df(spark, table),
            str(tmp_path),
            table,
        )
    assert_matches_sql(play_events(plays), str(tmp_path), get_query_sql("play_events"))

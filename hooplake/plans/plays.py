"""Parsing of free-text play-by-play descriptions into typed events.

Each description is parsed with the first pattern below that matches it in full. A is the acting player, matched
as the shortest possible non-empty string, and B is the other player.

    shot            A makes|misses 2|3-pt shot from N ft, optionally followed by (assist by B)
    free_throw      A makes|misses free throw
    start           A starts the period
    substitution    A enters for B
    rebound         Rebound by A
    turnover        Turnover by A
    foul            Foul by A
    other           anything else
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.functions.times import clock_to_seconds
from hooplake.operators.groups import Groups

# Maps each event kind to a substring that all of its descriptions contain.
PHRASES = {
    "shot": "-pt shot from ",
    "free_throw": " free throw",
    "start": " starts the period",
    "substitution": " enters for ",
    "rebound": "Rebound by ",
    "turnover": "Turnover by ",
    "foul": "Foul by ",
}
_ASSIST_PREFIX = " (assist by "
# Matches everything after the shooter's name. The other kinds are parsed without a regex, which is faster.
_SHOT_PATTERN = r"(?s)(?!\A) (?:makes|misses) [23]-pt shot from [0-9]{1,3} ft(?: \(assist by .+\))?\z"

_EVENT_FIELD_TYPES = {
    "kind": "string",
    "player": "string",
    "other_player": "string",
    "shot_value": "int",
    "feet": "int",
    "points": "int",
}


def _build_event_struct(**fields: Column | str | int) -> Column:
    values = {"points": 0, **fields}
    return F.struct(
        *(
            F.lit(values.get(name)).cast(type_name).alias(name)
            for name, type_name in _EVENT_FIELD_TYPES.items()
        )
    )


def _parse_shot(text: Column, shot_text: Column) -> Column:
    shot_value = F.when(
        F.substring_index(shot_text, "-", 1).endswith("3"), 3
    ).otherwise(2)
    assister_pos = F.locate(_ASSIST_PREFIX, shot_text) + len(_ASSIST_PREFIX)
    event = _build_event_struct(
        kind="shot",
        player=F.left(text, F.length(text) - F.length(shot_text)),
        other_player=F.when(
            shot_text.endswith(")"),
            F.substr(shot_text, assister_pos, F.length(shot_text) - assister_pos),
        ),
        shot_value=shot_value,
        feet=F.substring_index(F.substring_index(shot_text, " ft", 1), " ", -1),
        points=F.when(shot_text.startswith(" makes"), shot_value).otherwise(0),
    )
    return F.when(shot_text != "", event)


def _parse_by_suffix(text: Column, suffix: str, **fields: str | int) -> Column:
    player = F.left(text, F.length(text) - len(suffix))
    return F.when(
        text.endswith(suffix) & (text != suffix),
        _build_event_struct(player=player, **fields),
    )


def _parse_substitution(text: Column) -> Column:
    phrase = PHRASES["substitution"]
    phrase_pos = F.locate(phrase, text, 2)
    outgoing_player = F.substr(text, phrase_pos + len(phrase))
    event = _build_event_struct(
        kind="substitution",
        player=F.left(text, phrase_pos - 1),
        other_player=outgoing_player,
    )
    return F.when(
        text.contains(phrase) & (phrase_pos > 0) & (outgoing_player != ""), event
    )


def _parse_by_prefix(text: Column, kind: str) -> Column:
    prefix = PHRASES[kind]
    player = F.substr(text, F.lit(len(prefix) + 1))
    return F.when(
        text.startswith(prefix) & (text != prefix),
        _build_event_struct(kind=kind, player=player),
    )


def _parse_event(text: Column, shot_text: Column) -> Column:
    return F.coalesce(
        _parse_shot(text, shot_text),
        _parse_by_suffix(
            text, " makes free throw", kind="free_throw", shot_value=1, points=1
        ),
        _parse_by_suffix(text, " misses free throw", kind="free_throw", shot_value=1),
        _parse_by_suffix(text, PHRASES["start"], kind="start"),
        _parse_substitution(text),
        *(_parse_by_prefix(text, kind) for kind in ("rebound", "turnover", "foul")),
        _build_event_struct(kind="other"),
    )


def parse_plays(play_data: DataFrame) -> DataFrame:
    """Parse each row of the play log into a typed event, without deduplicating."""
    text = F.col("description")
    shot_text = F.when(
        text.contains(PHRASES["shot"]), F.regexp_extract(text, _SHOT_PATTERN, 0)
    )
    return play_data.withColumn("shot", shot_text).select(
        "game_id",
        F.col("playNo").alias("play_no"),
        "period",
        clock_to_seconds(F.col("clock")).alias("seconds_left"),
        F.col("teamName").alias("team"),
        F.inline(F.array(_parse_event(text, F.col("shot")))),
    )


def play_events(play_data: DataFrame, kinds: Sequence[str] = ()) -> DataFrame:
    """Return one typed event per play, optionally filtered to `kinds`. Duplicates are removed before parsing."""
    plays = play_data.select(
        "game_id", "playNo", "period", "clock", "teamName", "description"
    ).distinct()
    if not kinds:
        return parse_plays(plays)
    might_match = reduce(
        or_, (F.col("description").contains(PHRASES[kind]) for kind in kinds)
    )
    return parse_plays(plays.where(might_match)).where(F.col("kind").isin(*kinds))


def events_by_game(play_data: DataFrame, kinds: Sequence[str] = ()) -> Groups:
    """Return the `play_events` with a non-null team, partitioned by game."""
    team_plays = Groups.of(play_data.dropna(subset="teamName"), ["game_id"])
    return team_plays.transform(lambda plays: play_events(plays, kinds))

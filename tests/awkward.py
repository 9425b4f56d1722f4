"""Generates a small lake of synthetic rows, deliberately corrupted far more often than real scrapes are.

Every nullable column contains some nulls. The data is skewed toward one player name, one game and one duplicate row.
"""

import random
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from hooplake.plans.boxscore import ABSENCE_REASONS
from hooplake.sources.lake import lake_write
from hooplake.sources.schemas import SCHEMAS
from tests.support import make_df

TEAMS = ["Owls", "Elks", "Dun/Marrowe", "Île d'Or", "007"]
EDGE_CASE_TEAMS = [
    None,
    "",
    "Owls ",
    "OWLS",
    "a=b%20{c}",
    "__HIVE_DEFAULT_PARTITION__",
    "Owls/" * 100,
    "Île 🏀" * 60,
]
SURNAMES = ("Stone", "Stane", "Cole", "Ødegård")
PLAYERS = [
    f"{first} {last}" for first in ("Ada", "Ben", "Cyd", "Zoé") for last in SURNAMES
]
EDGE_CASE_PLAYERS = [None, "", "*", " ", "Ada Stone*", "ada  stone"]
EDGE_CASE_PLAYERS += ["Ben\u00a0Cole", "Zoe\u0301 Cole", "🏀 Cole", "A", "Ben" * 60]
EDGE_CASE_COUNTS = [None, "", " 7 ", "12.7", "-0.5", "1e1", "-3", "+2", ".5", "5."]
EDGE_CASE_COUNTS += ["7d", "NaN", "７", "\t4", "4\n", "99999999999"]
EDGE_CASE_CLOCKS = [
    None,
    "",
    "35",
    " 5:30",
    "1:02:30",
    "12:75",
    "0:00",
    "DNP",
    "did not play",
    "5:",
    "7:x:15",
    "9:30\n",
]
EDGE_CASE_YEARS = [None, "", "?", "2015.0", "2147483647", "-2000000000"]
EDGE_CASE_BIRTH_DATES = [None, "", "unknown", "February 30, 1990", "MAY 09, 1991"]
EDGE_CASE_BIRTH_DATES += ["Mar 4, 1988", "June 1, 2030", "1990-01-01"]
EDGE_CASE_NOTES = ["", "NULL", "# note", " padded ", 'a "quoted", word']
EDGE_CASE_NOTES += ["two\nlines", "back\\slash\\", '\\"', "long " * 5000]
EDGE_CASE_PLAYS = [
    None,
    "",
    "Timeout",
    "Foul by ",
    "ADA MAKES FREE THROW",
    "A enters for B enters for C",
    "Foul by A\nB",
]
GAME_IDS = [*range(1, 100), -5, 2**40, 2**63 - 1]


class _RawRowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.sides = {game_id: self.random.sample(TEAMS, 2) for game_id in GAME_IDS}

    def spoil(
        self, value: object, replacements: list, probability: float = 0.08
    ) -> object:
        return (
            self.random.choice(replacements)
            if self.random.random() < probability
            else value
        )

    def moment(self) -> datetime:
        """Pick a timestamp from a small set, so that ties occur, near week, month and refresh boundaries."""
        day_offset = timedelta(
            days=self.random.choice([-400, -29, -28, -7, -1, 0, 6, 7, 31])
        )
        jitter = timedelta(
            microseconds=self.random.choice([-1, 0, 0, 1]),
            hours=self.random.choice([0, 10]),
        )
        return datetime(2022, 3, 1) + day_offset + jitter

    def player(self) -> str | None:
        return self.spoil(
            self.spoil(self.random.choice(PLAYERS), PLAYERS[:1], 0.3), EDGE_CASE_PLAYERS
        )

    def game_and_team(self) -> tuple[int, str | None]:
        game_id = self.spoil(self.random.choice(GAME_IDS), [7], 0.3)
        return game_id, self.spoil(
            self.random.choice(self.sides[game_id]), EDGE_CASE_TEAMS
        )

    def line(self) -> tuple:
        twos, threes, free_throws = (
            self.random.randint(0, max_made) for max_made in (9, 4, 6)
        )
        shooting = [
            twos + threes,
            twos + threes + 5,
            threes,
            threes + self.random.randint(0, 4),
            free_throws,
            free_throws + 1,
        ]
        counts = [
            *shooting,
            *(self.random.randint(0, 6) for _ in range(6)),
            2 * twos + 3 * threes + free_throws,
        ]
        clock = f"{self.random.randint(1, 47)}:{self.random.randint(0, 59):02d}"
        clock = self.spoil(
            self.spoil(clock, list(ABSENCE_REASONS), 0.15), EDGE_CASE_CLOCKS
        )
        raw_counts = (
            self.spoil(str(count), EDGE_CASE_COUNTS, 0.04) for count in counts
        )
        return (*self.game_and_team(), self.player(), clock, *raw_counts, self.moment())

    def record(self) -> tuple:
        start_year = self.random.randint(2012, 2021)
        years = (
            self.spoil(str(year), EDGE_CASE_YEARS, 0.15)
            for year in (start_year, start_year + self.random.randint(-1, 6))
        )
        birth_date = self.spoil(
            f"March {self.random.randint(1, 2)}, {start_year - 21}",
            EDGE_CASE_BIRTH_DATES,
            0.4,
        )
        return (
            self.player(),
            *years,
            "G-F",
            "6-10",
            None,
            birth_date,
            self.random.choice(EDGE_CASE_NOTES),
            self.moment(),
        )

    def game(self, game_id: int) -> tuple:
        season = self.random.randint(2018, 2021)
        game_date = date(season, 12, self.random.randint(1, 9))
        scores = [self.random.randint(95, 104) for _ in range(2)]
        teams = [
            self.spoil(team, EDGE_CASE_TEAMS + TEAMS) for team in self.sides[game_id]
        ]
        values = [
            season,
            game_date,
            *teams,
            *scores,
            100,
            self.spoil(True, [False]),
            self.random.choice(EDGE_CASE_NOTES),
        ]
        return (
            game_id,
            *(self.spoil(value, [None], 0.05) for value in values),
            self.moment(),
        )

    def play(self, game_id: int, play_no: int) -> tuple:
        player, other_player = self.random.choices(PLAYERS[:7], k=2)
        outcome = self.random.choice(["makes", "makes", "misses"])
        shot = f"{player} {outcome} {self.random.choice('23')}-pt shot from {self.random.choice([0, 4, 5, 999, 1000])} ft"
        descriptions = [
            shot,
            f"{shot} (assist by {other_player})",
            f"{player} {outcome} free throw",
            f"Rebound by {player}",
        ]
        descriptions += [
            f"{player} starts the period",
            f"{player} enters for {other_player}",
        ] * 2
        return (
            game_id,
            play_no,
            self.spoil(self.random.choice([1, 4, 4, 5]), [None]),
            self.spoil(
                self.random.choice(["5:00", "5:01", "0:07", "11:42"]),
                [None, "--", "0:07.4", "100:00"],
            ),
            self.spoil(self.random.choice(self.sides[game_id]), EDGE_CASE_TEAMS),
            self.spoil(self.random.choice(descriptions), EDGE_CASE_PLAYS),
            self.moment() + timedelta(minutes=play_no),
        )

    def salary(self) -> tuple:
        amount = self.spoil(
            f"${self.random.randint(1, 9) * 250_000:,}",
            [None, "$0", "$ 5", "9" * 13, "$7 (TW)"],
            0.3,
        )
        return (
            self.player(),
            self.spoil(self.random.randint(2018, 2021), [None]),
            self.game_and_team()[1],
            amount,
        )

    def spell(self) -> tuple:
        start_date = date(
            self.random.randint(2018, 2021), 12, self.random.randint(1, 3)
        )
        coach = self.random.choice(["Cal", "Dee", "Éa"])
        team = self.random.choice(TEAMS)
        values = [
            coach,
            team,
            self.spoil("Head", ["head", "Assistant"], 0.2),
            start_date,
            start_date + timedelta(368),
        ]
        return tuple(self.spoil(value, [None], 0.12) for value in values)


def write_edge_case_lake(spark: SparkSession, root: str, seed: int = 1) -> None:
    generator = _RawRowGenerator(seed)
    play_numbers = {
        7: range(-3, 900),
        **dict.fromkeys([1, 2, 3, 4, 2**40], range(1, 300)),
    }
    tables = {
        "boxscore": [generator.line() for _ in range(2500)],
        "player_info": [generator.record() for _ in range(60)],
        "play_data": [
            generator.play(game_id, play_no)
            for game_id, play_range in play_numbers.items()
            for play_no in generator.random.sample(play_range, len(play_range) - 5)
        ],
        "salaries": [generator.salary() for _ in range(150)] + [(None,) * 4],
        "coaches": [generator.spell() for _ in range(40)],
    }
    for rows in tables.values():
        rows += generator.random.sample(rows, len(rows) // 10) + rows[:1] * (
            len(rows) // 3
        )
    tables["games"] = [generator.game(game_id) for game_id in GAME_IDS[1:]]
    for table, rows in tables.items():
        lake_write(make_df(spark, rows, SCHEMAS[table]).repartition(3), root, table)

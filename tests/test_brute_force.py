"""Check queries that have no SQL equivalent against brute-force Python reference implementations."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hooplake.analytics import queries as analytics
from hooplake.quality import queries as quality
from hooplake.sources.lake import read_table
from tests.support import assert_rows, get_reference_rows, query_duckdb


def test_lineup_plus_minus(spark, lake):
    lineups_by_period = defaultdict(lambda: defaultdict(set))
    games = defaultdict(set)
    scored = Counter()
    conceded = Counter()
    for play in sorted(
        get_reference_rows(lake, "play_events"), key=lambda play: play.play_no
    ):
        if play.team is None or play.period is None:
            continue
        lineups = lineups_by_period[play.game_id, play.period]
        if play.kind in ("start", "substitution"):
            lineups[play.team] = lineups[play.team] - {play.other_player} | {
                play.player
            }
        for team, lineup in lineups.items():
            if play.points > 0 and len(lineup) == 5:
                key = team, " | ".join(sorted(lineup))
                games[key].add(play.game_id)
                (scored if team == play.team else conceded)[key] += play.points

    assert games
    assert_rows(
        analytics.lineup_plus_minus(spark, lake),
        [
            (
                *key,
                len(games[key]),
                scored[key],
                conceded[key],
                scored[key] - conceded[key],
            )
            for key in games
        ],
    )


def _build_teammate_graph(lake):
    teammates = defaultdict(dict)
    for pair in get_reference_rows(lake, "teammate_pairs"):
        teammates[pair.player_a][pair.player_b] = teammates[pair.player_b][
            pair.player_a
        ] = pair.games
    return teammates


def test_teammate_separation(spark, lake):
    teammates = _build_teammate_graph(lake)
    points = Counter()
    for line in get_reference_rows(lake, "clean_boxscore"):
        if line.player is not None:
            points[line.player] += line.PTS or 0
    source = min(points, key=lambda player: (-points[player], player))
    visited, frontier, hops = {source: (0, None)}, {source}, 0
    while frontier:
        hops += 1
        next_frontier = {
            teammate for player in frontier for teammate in teammates[player]
        } - visited.keys()
        visited |= {
            player: (hops, min(teammates[player].keys() & frontier))
            for player in next_frontier
        }
        frontier = next_frontier

    expected = [
        (player, source, *visited.get(player, (None, None))) for player in points
    ]
    assert_rows(analytics.teammate_separation(spark, lake), expected)


def test_teammate_centrality(spark, lake):
    teammates = _build_teammate_graph(lake)
    weights = np.array(
        [[edges.get(other, 0) for other in teammates] for edges in teammates.values()]
    )
    ranks = np.linalg.solve(
        np.eye(len(weights)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(weights), 0.15),
    )
    expected = [
        (player, len(edges), sum(edges.values()), rank)
        for (player, edges), rank in zip(teammates.items(), ranks.tolist(), strict=True)
    ]
    assert_rows(analytics.teammate_centrality(spark, lake), expected, rel_tol=1e-8)


def _within_one_edit(shorter: str, longer: str) -> bool:
    prefix_len = next(
        (
            index
            for index, pair in enumerate(zip(shorter, longer))
            if pair[0] != pair[1]
        ),
        len(shorter),
    )
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def test_player_identity_clusters(spark, lake):
    names_sql = " UNION ALL ".join(
        f"SELECT playerName FROM {name}"
        for name in ("boxscore", "player_info", "salaries")
    )
    name_counts = Counter(
        query_duckdb(lake, names_sql)["playerName"].drop_null().to_pylist()
    )
    normalized = {
        name: re.sub("[ \u00a0]+", " ", name.replace("*", "")).strip(" ").lower()
        for name in name_counts
    }
    clusters = []
    for name in sorted(
        filter(normalized.get, normalized), key=lambda name: len(normalized[name])
    ):
        matches = [
            cluster
            for cluster in clusters
            if any(
                _within_one_edit(normalized[other], normalized[name])
                for other in cluster
            )
        ]
        clusters = [cluster for cluster in clusters if cluster not in matches] + [
            {name}.union(*matches)
        ]

    expected = [
        (
            name,
            name_counts[name],
            min(cluster, key=lambda other: (-name_counts[other], other)),
            len(cluster),
        )
        for cluster in clusters
        for name in cluster
    ]
    assert_rows(quality.player_identity_clusters(spark, lake), expected)

"""Estimates from sketches and samples stay within their stated error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from hooplake.analytics import approximate
from hooplake.analytics import queries as analytics
from hooplake.definitions import inline_dependencies
from tests.support import get_reference_rows, query_duckdb, tuples


def _is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_distinct_players(spark, lake):
    exact_sql = inline_dependencies("""-- uses: clean_boxscore
        SELECT team, seasonStartYear, count(*), count(DISTINCT player)
        FROM clean_boxscore JOIN games USING (game_id)
        WHERE player IS NOT NULL AND team IS NOT NULL AND seasonStartYear IS NOT NULL
        GROUP BY CUBE (team, seasonStartYear)""")
    estimates = tuples(analytics.approx_distinct_players(spark, lake))
    for estimated, expected in zip(
        estimates, tuples(query_duckdb(lake, exact_sql)), strict=True
    ):
        assert estimated[:3] == expected[:3]
        assert _is_within_tolerance(estimated[3], expected[3])


def test_approx_stat_quantiles(spark, lake):
    values_by_team_stat = defaultdict(list)
    for line in get_reference_rows(lake, "clean_boxscore"):
        for stat in approximate.SPREAD_STATS:
            if getattr(line, stat) is not None:
                values_by_team_stat[line.team, stat].append(getattr(line, stat))

    estimates = analytics.approx_stat_quantiles(spark, lake).collect()
    assert len(estimates) == len(values_by_team_stat)
    for row in estimates:
        values = np.array(values_by_team_stat[row.team, row.stat])
        assert row.value_count == len(values)
        assert row.p25 <= row.p50 <= row.p90 <= row.p99
        for column, probability in approximate.QUANTILES.items():
            assert row[column] in values
            assert np.mean(values < row[column]) <= probability + 0.005
            assert np.mean(values <= row[column]) >= probability - 0.005

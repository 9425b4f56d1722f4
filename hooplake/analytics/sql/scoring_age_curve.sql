-- uses: player_season_lines
SELECT earlier.age, count(*) AS players, avg(earlier.avg_points) AS avg_before, avg(later.avg_points) AS avg_after,
       count(*) FILTER (later.avg_points > earlier.avg_points) AS improved
FROM player_season_lines AS earlier
JOIN player_season_lines AS later ON later.player = earlier.player AND later.season = earlier.season + 1
WHERE earlier.games >= 5 AND later.games >= 5 AND earlier.age IS NOT NULL
GROUP BY earlier.age

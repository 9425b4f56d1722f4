-- uses: player_season_lines
SELECT season, player, games, avg_points, rank() OVER (PARTITION BY season ORDER BY avg_points DESC) AS place,
       cume_dist() OVER (PARTITION BY season ORDER BY avg_points) AS percentile
FROM player_season_lines
WHERE games >= 5

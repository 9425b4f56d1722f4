-- uses: clean_boxscore
SELECT grouping(team, seasonStartYear, isRegular)::INTEGER AS rolled_up,
       team, seasonStartYear AS season, isRegular AS is_regular,
       count(*) AS line_count, count(DISTINCT player) AS players, avg(PTS) AS avg_points,
       sum(FG3) / nullif(sum(FG3A), 0) AS three_accuracy, sum(FG3A) / nullif(sum(FGA), 0) AS three_share
FROM clean_boxscore LEFT JOIN games USING (game_id)
GROUP BY CUBE (team, seasonStartYear, isRegular)
HAVING count(*) > 0

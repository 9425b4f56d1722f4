-- uses: player_game_log, player_careers
SELECT player, season, (season + 1 - year(birth_date))::INTEGER AS age, count(PTS) AS games,
       count(DISTINCT team) AS teams, sum(minutes_played) AS minutes, sum(PTS)::BIGINT AS points,
       sum(PTS) / nullif(count(PTS), 0) AS avg_points, sum(FG) / nullif(sum(FGA), 0) AS fg_accuracy,
       sum(FG3) / nullif(sum(FG3A), 0) AS three_accuracy, sum(FT) / nullif(sum(FTA), 0) AS ft_accuracy
FROM player_game_log LEFT JOIN player_careers USING (player)
GROUP BY player, season, birth_date

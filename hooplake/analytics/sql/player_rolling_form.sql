-- uses: player_game_log
SELECT player, game_id, game_number, avg(PTS) OVER recent AS recent_avg_points,
       sum(FG3) OVER recent / nullif(sum(FG3A) OVER recent, 0) AS recent_three_accuracy,
       (sum(PTS) OVER (PARTITION BY player ORDER BY game_number))::BIGINT AS points_to_date,
       PTS IS NOT NULL AND (count(PTS) OVER earlier = 0 OR PTS > max(PTS) OVER earlier) AS new_high
FROM player_game_log
WINDOW recent AS (PARTITION BY player ORDER BY game_number ROWS 9 PRECEDING),
       earlier AS (PARTITION BY player ORDER BY game_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)

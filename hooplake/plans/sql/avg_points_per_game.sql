-- uses: clean_boxscore
SELECT player, count(PTS) AS games, avg(PTS) AS avg_points FROM clean_boxscore GROUP BY player

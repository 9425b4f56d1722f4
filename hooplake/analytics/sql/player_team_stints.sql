-- uses: player_game_log
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY player ORDER BY game_number)
              - row_number() OVER (PARTITION BY player, team ORDER BY game_number) AS island
    FROM player_game_log
    WHERE team IS NOT NULL
)
SELECT player, row_number() OVER in_order AS stint, team, lag(team) OVER in_order AS previous_team,
       min(game_date) AS start_date, max(game_date) AS end_date, count(*) AS games, avg(PTS) AS avg_points
FROM islands
GROUP BY player, team, island
WINDOW in_order AS (PARTITION BY player ORDER BY min(game_number))

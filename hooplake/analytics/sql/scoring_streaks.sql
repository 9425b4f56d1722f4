-- uses: player_game_log
WITH flagged AS (
    SELECT *, game_number = max(game_number) OVER (PARTITION BY player) AS is_last FROM player_game_log
), high AS (
    SELECT *, game_number - row_number() OVER (PARTITION BY player ORDER BY game_number) AS streak
    FROM flagged
    WHERE PTS >= 20
)
SELECT player, arg_min(game_id, game_number) AS first_game_id, min(game_date) AS start_date,
       max(game_date) AS end_date, count(*) AS games, sum(PTS)::BIGINT AS points, bool_or(is_last) AS ongoing
FROM high
GROUP BY player, streak
HAVING count(*) >= 3

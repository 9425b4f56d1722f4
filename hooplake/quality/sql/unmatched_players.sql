-- uses: clean_boxscore, player_careers
SELECT player,
       CASE WHEN player IN (SELECT replace(playerName, '*', '') FROM player_info) THEN 'no_birth_date'
            WHEN replace(player, '*', '') IN (SELECT player FROM player_careers) THEN 'marker'
            ELSE 'unknown_name' END AS reason,
       line_count, games, points
FROM (SELECT player, count(*) AS line_count, count(DISTINCT game_id) AS games, sum(PTS)::BIGINT AS points
      FROM clean_boxscore ANTI JOIN player_careers USING (player)
      WHERE player IS NOT NULL
      GROUP BY player)

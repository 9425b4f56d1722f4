-- uses: clean_boxscore
WITH spots AS (SELECT DISTINCT game_id, team, player FROM clean_boxscore)
SELECT a.player AS player_a, b.player AS player_b, count(DISTINCT game_id) AS games, count(DISTINCT team) AS teams
FROM spots AS a JOIN spots AS b USING (game_id, team)
WHERE a.player < b.player
GROUP BY ALL

-- uses: current_lines
SELECT player, game_id, team, minutes_played, FG, FGA, FG3, FG3A, FT, FTA, PTS,
       gameDate AS game_date, seasonStartYear AS season,
       CASE team WHEN homeTeam THEN true WHEN awayTeam THEN false END AS is_home,
       CASE team WHEN homeTeam THEN awayTeam WHEN awayTeam THEN homeTeam END AS opponent,
       row_number() OVER in_order AS game_number,
       (gameDate - lag(gameDate) OVER in_order)::INTEGER AS days_since_last
FROM current_lines JOIN games USING (game_id)
WHERE gameDate IS NOT NULL AND seasonStartYear IS NOT NULL
WINDOW in_order AS (PARTITION BY player ORDER BY gameDate, game_id)

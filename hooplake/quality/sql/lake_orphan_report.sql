WITH known AS (
    SELECT 'game_id' AS column_name, game_id::VARCHAR AS value FROM games
    UNION SELECT 'playerName', replace(playerName, '*', '') FROM player_info
    UNION SELECT 'teamName', homeTeam FROM games
    UNION SELECT 'teamName', awayTeam FROM games
), used AS (
    SELECT 'boxscore' AS table_name, 'game_id' AS column_name, game_id::VARCHAR AS value FROM boxscore
    UNION ALL SELECT 'play_data', 'game_id', game_id::VARCHAR FROM play_data
    UNION ALL SELECT 'boxscore', 'playerName', playerName FROM boxscore
    UNION ALL SELECT 'salaries', 'playerName', playerName FROM salaries
    UNION ALL SELECT 'boxscore', 'teamName', teamName FROM boxscore
    UNION ALL SELECT 'coaches', 'teamName', teamName FROM coaches
)
SELECT table_name, used.column_name, count(*) AS row_count,
       count(*) FILTER (coalesce(used.value, '') = '') AS blank_rows,
       count(*) FILTER (used.value <> '' AND known.value IS NULL) AS orphan_rows,
       count(DISTINCT used.value) FILTER (used.value <> '' AND known.value IS NULL) AS orphan_values
FROM used LEFT JOIN known ON used.column_name = known.column_name AND used.value = known.value
GROUP BY ALL

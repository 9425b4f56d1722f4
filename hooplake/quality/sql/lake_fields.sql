-- Every field of the six tables as text, one row each.
WITH fields AS (
    SELECT 'boxscore' AS table_name, *
    FROM (UNPIVOT (SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM boxscore) ON COLUMNS(*))
    UNION ALL
    SELECT 'coaches', *
    FROM (UNPIVOT (SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM coaches) ON COLUMNS(*))
    UNION ALL
    SELECT 'games', *
    FROM (UNPIVOT (SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM games) ON COLUMNS(*))
    UNION ALL
    SELECT 'play_data', *
    FROM (UNPIVOT (SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM play_data) ON COLUMNS(*))
    UNION ALL
    SELECT 'player_info', *
    FROM (UNPIVOT (SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM player_info) ON COLUMNS(*))
    UNION ALL
    SELECT 'salaries', *
    FROM (UNPIVOT (SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM salaries) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value.text AS field, value.type = 'VARCHAR' AS is_text FROM fields

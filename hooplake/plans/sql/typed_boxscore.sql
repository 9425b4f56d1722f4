-- Every raw line, typed, whether or not the player took part.
SELECT game_id, nullif(teamName, '') AS team, nullif(playerName, '') AS player,
       TRY_CAST(regexp_extract(MP, '^([0-9]+):', 1) AS DOUBLE)
           + TRY_CAST(regexp_extract(MP, ':([0-9]+)$', 1) AS DOUBLE) / 60 AS minutes_played,
       TRY_CAST(trunc(TRY_CAST(regexp_extract(
           COLUMNS('^(FG|FGA|FG3|FG3A|FT|FTA|TRB|AST|STL|BLK|TOV|PF|PTS)$'),
           '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$') AS DOUBLE)) AS INTEGER) AS '\1',
       coalesce(MP NOT IN ('', 'Did Not Dress', 'Did Not Play', 'Not With Team', 'Player Suspended'), false) AS took_part,
       scrapedAt, teamName, playerName, MP, boxscore.PTS AS raw_points
FROM boxscore

SELECT game_id, playerName, MP,
       regexp_extract(MP, '^([0-9]+):', 1) AS minute_digits, regexp_extract(MP, ':([0-9]+)$', 1) AS second_digits
FROM boxscore

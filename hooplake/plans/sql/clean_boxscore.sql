-- uses: typed_boxscore
SELECT game_id, team, player, minutes_played, FG, FGA, FG3, FG3A, FT, FTA, PTS
FROM typed_boxscore
WHERE took_part

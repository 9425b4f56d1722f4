-- uses: typed_boxscore
SELECT game_id, playerName, MP, minutes_played FROM typed_boxscore

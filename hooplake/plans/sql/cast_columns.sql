-- uses: typed_boxscore
SELECT game_id, teamName, playerName, MP, FG, FGA, FG3, FG3A, FT, FTA, PTS FROM typed_boxscore

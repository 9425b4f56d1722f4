-- uses: typed_boxscore
SELECT game_id, team, player, minutes_played, FG, FGA, FG3, FG3A, FT, FTA, PTS
FROM typed_boxscore
WHERE player IS NOT NULL
QUALIFY took_part AND row_number() OVER (
    PARTITION BY game_id, player
    ORDER BY scrapedAt DESC, took_part DESC, PTS DESC, minutes_played DESC,
             FG DESC, FGA DESC, FG3 DESC, FG3A DESC, FT DESC, FTA DESC, team DESC) = 1

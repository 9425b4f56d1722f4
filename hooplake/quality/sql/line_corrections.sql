-- uses: typed_boxscore
WITH scrapes AS (
    SELECT *, (team, minutes_played, FG, FGA, FG3, FG3A, FT, FTA, PTS) AS line
    FROM typed_boxscore
    WHERE player IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY game_id, player, scrapedAt
        ORDER BY took_part DESC, PTS DESC, minutes_played DESC,
                 FG DESC, FGA DESC, FG3 DESC, FG3A DESC, FT DESC, FTA DESC, team DESC) = 1
), earliest AS (
    SELECT DISTINCT ON (game_id, player) * FROM scrapes ORDER BY scrapedAt
), latest AS (
    SELECT DISTINCT ON (game_id, player) * FROM scrapes ORDER BY scrapedAt DESC
)
SELECT game_id, player,
       CASE WHEN earliest.took_part > latest.took_part THEN 'withdrawn'
            WHEN earliest.took_part < latest.took_part THEN 'reinstated'
            WHEN latest.took_part AND earliest.line IS DISTINCT FROM latest.line THEN 'corrected' END AS change,
       (latest.scrapedAt::DATE - earliest.scrapedAt::DATE)::INTEGER AS days_later,
       CASE WHEN earliest.took_part THEN earliest.PTS END AS points_before,
       CASE WHEN latest.took_part THEN latest.PTS END AS points_after
FROM earliest JOIN latest USING (game_id, player)
WHERE change IS NOT NULL

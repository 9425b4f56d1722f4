-- uses: typed_player_info, player_game_log
WITH careers AS (
    SELECT player, career_start, birth_date, max(career_end) AS career_end
    FROM typed_player_info
    WHERE birthDate <> ''
    GROUP BY ALL
), tried AS (
    SELECT player, game_id, season, career_start, career_end, birth_date,
           season + 1 BETWEEN career_start AND career_end AS fits
    FROM player_game_log JOIN careers USING (player)
)
SELECT player, game_id, season, count(*) AS careers, count(*) FILTER (fits) AS fitting,
       first(career_start ORDER BY career_start DESC, birth_date DESC) FILTER (fits) AS career_start,
       first(career_end ORDER BY career_start DESC, birth_date DESC) FILTER (fits) AS career_end,
       first(birth_date ORDER BY career_start DESC, birth_date DESC) FILTER (fits) AS birth_date
FROM tried
GROUP BY player, game_id, season
HAVING count(*) >= 2

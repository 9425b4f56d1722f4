-- uses: typed_boxscore
WITH classes AS (
    SELECT player, game_id,
           CASE WHEN bool_or(took_part) THEN 'played'
                WHEN bool_or(MP = 'Player Suspended') THEN 'suspended'
                WHEN bool_or(MP = 'Not With Team') THEN 'not_with_team'
                WHEN bool_or(MP = 'Did Not Dress') THEN 'did_not_dress'
                WHEN bool_or(MP = 'Did Not Play') THEN 'did_not_play'
                ELSE 'unrecorded' END AS class
    FROM typed_boxscore
    WHERE player IS NOT NULL
    GROUP BY player, game_id
)
SELECT player, seasonStartYear AS season,
       count(*) FILTER (class = 'played') AS played,
       count(*) FILTER (class = 'suspended') AS suspended,
       count(*) FILTER (class = 'not_with_team') AS not_with_team,
       count(*) FILTER (class = 'did_not_dress') AS did_not_dress,
       count(*) FILTER (class = 'did_not_play') AS did_not_play,
       count(*) FILTER (class = 'unrecorded') AS unrecorded,
       played / count(*) AS played_share
FROM classes LEFT JOIN games USING (game_id)
GROUP BY player, seasonStartYear

-- uses: player_boxstats
SELECT team, (rank() OVER (PARTITION BY team ORDER BY PTS DESC))::INTEGER AS place,
       player, game_id, PTS, minutes_played, career_start
FROM player_boxstats
WHERE team IS NOT NULL AND PTS IS NOT NULL
QUALIFY place <= 10

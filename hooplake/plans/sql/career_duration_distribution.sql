-- uses: player_boxstats
SELECT career_duration, count(DISTINCT player) AS players
FROM player_boxstats
WHERE career_duration IS NOT NULL
GROUP BY career_duration

-- uses: player_boxstats
WITH ages AS (
    SELECT 'career_start_age' AS age_column, career_start_age AS age, player FROM player_boxstats
    UNION ALL
    SELECT 'career_end_age', career_end_age, player FROM player_boxstats
), bands AS (
    SELECT age_column, (floor(age / 5) * 5)::INTEGER AS age_from, count(DISTINCT player) AS players
    FROM ages
    WHERE age IS NOT NULL
    GROUP BY ALL
)
SELECT *, players / sum(players) OVER (PARTITION BY age_column) AS share FROM bands

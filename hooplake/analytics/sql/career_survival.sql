-- uses: player_careers
WITH careers AS (
    SELECT (floor(career_start_age / 5) * 5)::INTEGER AS age_from, career_duration,
           career_end = max(career_end) OVER () AS is_running
    FROM player_careers
    WHERE player IS NOT NULL AND career_start_age IS NOT NULL AND career_duration >= 0
), counts AS (
    SELECT age_from, career_duration,
           (sum(count(*)) OVER (PARTITION BY age_from ORDER BY career_duration DESC))::BIGINT AS at_risk,
           count(*) FILTER (NOT is_running) AS ended, count(*) FILTER (is_running) AS running
    FROM careers
    GROUP BY age_from, career_duration
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY age_from ORDER BY career_duration) AS survival FROM counts

-- uses: decided_sides
WITH credited AS (
    SELECT *, (SELECT first(coachName ORDER BY startDate DESC, coachName)
               FROM coaches
               WHERE coachType = 'Head' AND coachName IS NOT NULL AND teamName = team
                 AND startDate <= gameDate AND (endDate IS NULL OR endDate >= gameDate)) AS coach
    FROM decided_sides
    WHERE gameDate IS NOT NULL AND team <> ''
)
SELECT coach, team, count(*) FILTER (scored > conceded) AS wins, count(*) FILTER (scored < conceded) AS losses,
       min(gameDate) AS first_date, max(gameDate) AS last_date
FROM credited
GROUP BY coach, team

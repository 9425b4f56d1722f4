-- uses: player_season_lines
WITH pay AS (
    SELECT playerName AS player, seasonStartYear AS season, sum(digits::BIGINT)::BIGINT AS dollars
    FROM (SELECT DISTINCT *, regexp_replace(salary, '[$, ]', '', 'g') AS digits FROM salaries)
    WHERE playerName <> '' AND seasonStartYear IS NOT NULL AND regexp_full_match(digits, '[0-9]{1,12}')
    GROUP BY ALL
)
SELECT player, season, dollars, coalesce(line.games, 0) AS games, coalesce(line.points, 0) AS points,
       CASE WHEN line.points > 0 THEN dollars / line.points END AS dollars_per_point
FROM pay LEFT JOIN player_season_lines AS line USING (player, season)

-- uses: current_lines, play_events
WITH sides AS (
    SELECT game_id, 'home' AS side, homeTeam AS team, pointsHome AS listed_points FROM games
    UNION ALL
    SELECT game_id, 'away', awayTeam, pointsAway FROM games
), totals AS (
    SELECT *,
           (SELECT sum(PTS)::BIGINT FROM current_lines WHERE game_id = sides.game_id AND team = sides.team) AS box_points,
           (SELECT sum(points)::BIGINT FROM play_events WHERE game_id = sides.game_id AND team = sides.team) AS play_points
    FROM sides
)
SELECT *, CASE WHEN listed_points IS NULL THEN 'no_score'
               WHEN box_points IS NULL THEN 'no_lines'
               WHEN box_points <> listed_points THEN 'box_differs'
               WHEN play_points <> listed_points THEN 'plays_differ'
               ELSE 'agrees' END AS verdict
FROM totals

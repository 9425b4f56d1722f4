-- uses: play_events
WITH attempts AS (
    SELECT * FROM play_events WHERE kind IN ('shot', 'free_throw') AND team IS NOT NULL
)
SELECT player, count(DISTINCT game_id) AS games, count(*) AS attempts, sum(points)::BIGINT AS points,
       count(*) FILTER (shot_value = 3) AS threes_attempted, count(*) FILTER (points = 3) AS threes_made
FROM attempts AS play
WHERE period >= 4 AND seconds_left <= 300
  AND (SELECT coalesce(sum(CASE WHEN earlier.team = play.team THEN earlier.points ELSE -earlier.points END), 0)
       FROM attempts AS earlier
       WHERE earlier.game_id = play.game_id AND earlier.play_no < play.play_no) BETWEEN -5 AND 5
GROUP BY player

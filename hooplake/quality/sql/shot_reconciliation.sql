-- uses: current_lines, play_events
WITH logged AS (
    SELECT game_id, player, count(*) FILTER (kind = 'shot') AS play_shots,
           count(*) FILTER (kind = 'free_throw') AS play_free_throws, sum(points)::BIGINT AS play_points
    FROM play_events
    WHERE kind IN ('shot', 'free_throw')
    GROUP BY ALL
), paired AS (
    SELECT game_id, player, FGA AS box_shots, FTA AS box_free_throws, PTS AS box_points,
           coalesce(play_shots, 0) AS play_shots, coalesce(play_free_throws, 0) AS play_free_throws,
           coalesce(play_points, 0) AS play_points
    FROM (SELECT * FROM current_lines WHERE game_id IN (SELECT game_id FROM play_data))
    FULL JOIN logged USING (game_id, player)
)
SELECT * FROM paired
WHERE (box_shots = play_shots AND box_free_throws = play_free_throws AND box_points = play_points) IS NOT TRUE

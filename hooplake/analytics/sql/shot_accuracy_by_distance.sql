-- uses: play_events
WITH counts AS (
    SELECT player, shot_value, feet // 5 * 5 AS feet_from, count(*) AS attempted, count(*) FILTER (points > 0) AS made,
           count(other_player) FILTER (points > 0) AS assisted
    FROM play_events
    WHERE kind = 'shot'
    GROUP BY ALL
)
SELECT *, made / attempted AS accuracy, sum(made) OVER spot / sum(attempted) OVER spot AS overall_accuracy
FROM counts
WINDOW spot AS (PARTITION BY shot_value, feet_from)

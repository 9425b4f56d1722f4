-- uses: typed_boxscore
WITH rates AS (
    SELECT player, count(*) AS line_count, sum(COLUMNS('^(PTS|FG3A|FTA|TRB|AST|BLK)$')) / sum(minutes_played) AS 'rate_\1'
    FROM typed_boxscore
    WHERE took_part AND player IS NOT NULL AND minutes_played > 0 AND COLUMNS('^(PTS|FG3A|FTA|TRB|AST|BLK)$') IS NOT NULL
    GROUP BY player
    HAVING count(*) >= 10
)
SELECT player, line_count,
       coalesce((COLUMNS('rate_') - avg(COLUMNS('rate_')) OVER ()) / nullif(stddev_pop(COLUMNS('rate_')) OVER (), 0), 0)
FROM rates

-- uses: clean_boxscore
SELECT player, sum(FG3)::BIGINT AS made, sum(FG3A)::BIGINT AS attempted, made / nullif(attempted, 0) AS accuracy
FROM clean_boxscore
GROUP BY player

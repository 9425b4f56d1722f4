-- uses: typed_boxscore
WITH judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN MP IS NULL OR NOT regexp_full_match(MP, '[0-9]+:[0-5][0-9]') THEN 'bad_clock' END,
        CASE WHEN (FG >= 0 AND FGA >= 0 AND FG3 >= 0 AND FG3A >= 0 AND FT >= 0 AND FTA >= 0 AND PTS >= 0) IS NOT TRUE
             THEN 'bad_count' END,
        CASE WHEN FG > FGA OR FG3 > FG3A OR FT > FTA THEN 'made_over_attempted' END,
        CASE WHEN player IS NULL OR team IS NULL THEN 'no_name' END,
        CASE WHEN PTS <> 2 * FG::BIGINT + FG3 + FT THEN 'points_mismatch' END) AS reasons
    FROM typed_boxscore
    WHERE took_part OR coalesce(MP, '') = ''
)
SELECT game_id, teamName, playerName, MP, raw_points AS PTS, reasons FROM judged WHERE reasons <> ''

-- uses: clean_boxscore, clean_players
SELECT line.player, game_id, team, career_start, career_end, birth_date, record.player IS NOT NULL AS matched
FROM clean_boxscore AS line LEFT JOIN clean_players AS record ON line.player = record.player

-- uses: typed_player_info
SELECT player, career_start, birth_date, career_start_age FROM typed_player_info WHERE birthDate <> ''

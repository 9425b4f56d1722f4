-- uses: typed_player_info
SELECT player, career_end, birth_date, career_end_age FROM typed_player_info WHERE birthDate <> ''

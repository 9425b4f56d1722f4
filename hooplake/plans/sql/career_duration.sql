-- uses: typed_player_info
SELECT player, career_start, career_end, career_duration FROM typed_player_info WHERE birthDate <> ''

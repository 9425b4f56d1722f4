-- uses: typed_player_info
SELECT playerName, birthDate, year(birth_date)::INTEGER AS birth_year FROM typed_player_info

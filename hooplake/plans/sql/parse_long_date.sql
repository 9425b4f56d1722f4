-- uses: typed_player_info
SELECT playerName, birthDate, birth_date FROM typed_player_info

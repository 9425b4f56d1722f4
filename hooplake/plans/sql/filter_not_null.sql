SELECT * FROM player_info WHERE nullif(birthDate, '') IS NOT NULL

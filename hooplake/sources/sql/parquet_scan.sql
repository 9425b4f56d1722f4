SELECT playerName, "From", "To", birthDate FROM player_info

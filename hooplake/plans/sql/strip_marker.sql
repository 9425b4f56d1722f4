SELECT playerName, replace(playerName, '*', '') AS player FROM player_info

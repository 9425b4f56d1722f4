SELECT playerName AS player, "From" AS career_start, "To" AS career_end, birthDate AS birth_date FROM player_info

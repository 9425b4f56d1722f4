-- uses: player_careers
SELECT player, career_start, career_end, birth_date FROM player_careers

-- uses: typed_player_info
SELECT DISTINCT ON (player) player, career_start, career_end, birth_date, scrapedAt
FROM typed_player_info
WHERE birthDate <> ''
ORDER BY career_start DESC, career_end DESC, birth_date DESC, scrapedAt DESC

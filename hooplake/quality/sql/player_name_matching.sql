-- uses: unmatched_players, player_careers
WITH names AS (
    SELECT *, lower(trim(regexp_replace(replace(replace(player, '*', ''), chr(160), ' '), ' +', ' ', 'g'), ' ')) AS folded
    FROM (SELECT player, true AS wanted FROM unmatched_players UNION ALL SELECT player, false FROM player_careers)
), alphabet AS (
    -- DuckDB's levenshtein counts bytes, so every character in use is first given a one-byte stand-in.
    SELECT string_agg(letter, '' ORDER BY code) AS letters, string_agg(chr(code), '' ORDER BY code) AS stand_ins
    FROM (SELECT letter, (row_number() OVER ())::INTEGER AS code
          FROM (SELECT DISTINCT unnest(regexp_extract_all(folded, '(?s).')) AS letter FROM names))
), plain AS (
    SELECT player, wanted,
           translate(folded, (SELECT letters FROM alphabet), (SELECT stand_ins FROM alphabet)) AS text
    FROM names
), near AS (
    SELECT a.player, b.player AS candidate, levenshtein(a.text, b.text)::INTEGER AS distance
    FROM plain AS a JOIN plain AS b ON length(b.text) BETWEEN length(a.text) - 2 AND length(a.text) + 2
    WHERE a.wanted AND NOT b.wanted AND distance <= 2
)
SELECT player, first(candidate ORDER BY distance, candidate) AS best_match, min(distance) AS distance,
       count(candidate) AS candidates
FROM unmatched_players LEFT JOIN near USING (player)
GROUP BY player

-- Every raw player record, typed, whether or not it states a birth date.
WITH typed AS (
    SELECT replace(nullif(playerName, ''), '*', '') AS player,
           TRY_CAST(trunc(TRY_CAST(regexp_extract(
               COLUMNS('^(From|To)$'),
               '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$') AS DOUBLE)) AS INTEGER) AS 'year_\1',
           CASE WHEN regexp_full_match(birthDate, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') AND birthDate NOT LIKE '%0000'
                THEN try_strptime(birthDate, '%B %d, %Y')::DATE END AS birth_date,
           playerName, birthDate, scrapedAt
    FROM player_info
)
SELECT player, year_From AS career_start, year_To AS career_end, birth_date,
       TRY_CAST(year_To::BIGINT - year_From AS INTEGER) AS career_duration,
       TRY_CAST(year_From - year(birth_date) AS INTEGER) AS career_start_age,
       TRY_CAST(year_To - year(birth_date) AS INTEGER) AS career_end_age,
       playerName, birthDate, scrapedAt
FROM typed

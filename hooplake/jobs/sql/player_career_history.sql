-- uses: typed_player_info
WITH refreshes AS (
    SELECT unnest(generate_series(date_trunc('month', min(scrapedAt))::TIMESTAMP + INTERVAL 10 HOUR,
                                  max(scrapedAt) + INTERVAL 2 MONTH, INTERVAL 1 MONTH)) AS moment
    FROM player_info
), in_force AS (
    SELECT player, moment::DATE AS valid_from, career_start, career_end, birth_date,
           (career_start, career_end, birth_date)::VARCHAR AS record
    FROM refreshes JOIN typed_player_info ON scrapedAt < moment
    WHERE birthDate <> '' AND player IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player, moment
                               ORDER BY career_start DESC, career_end DESC, birth_date DESC) = 1
), changes AS (
    SELECT * FROM in_force
    QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY player ORDER BY valid_from)
)
SELECT player, (row_number() OVER in_time)::INTEGER AS version, valid_from, lead(valid_from) OVER in_time AS valid_to,
       career_start, career_end, birth_date
FROM changes
WINDOW in_time AS (PARTITION BY player ORDER BY valid_from)

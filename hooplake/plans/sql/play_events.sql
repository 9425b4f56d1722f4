WITH matched AS (
    SELECT *,
           regexp_extract(description,
                          '(?s)^(.+?) (makes|misses) ([23])-pt shot from ([0-9]{1,3}) ft(?: \(assist by (.+)\))?$',
                          ['who', 'outcome', 'worth', 'feet', 'helper']) AS shot,
           regexp_extract(description, '(?s)^(.+?) (makes|misses) free throw$', ['who', 'outcome']) AS free_throw,
           regexp_extract(description, '(?s)^(.+?) starts the period$', 1) AS starter,
           regexp_extract(description, '(?s)^(.+?) enters for (.+)$', ['who', 'leaver']) AS change,
           regexp_extract(description, '(?s)^(Rebound|Turnover|Foul) by (.+)$', ['what', 'who']) AS deed
    FROM (SELECT DISTINCT ON (game_id, playNo) * FROM play_data)
), events AS (
    SELECT *, CASE WHEN shot.who <> '' THEN ['shot', shot.who, shot.helper, shot.worth, shot.feet, shot.outcome]
                   WHEN free_throw.who <> '' THEN ['free_throw', free_throw.who, NULL, '1', NULL, free_throw.outcome]
                   WHEN starter <> '' THEN ['start', starter]
                   WHEN change.who <> '' THEN ['substitution', change.who, change.leaver]
                   WHEN deed.who <> '' THEN [lower(deed.what), deed.who]
                   ELSE ['other'] END AS parts
    FROM matched
)
SELECT game_id, playNo AS play_no, period,
       CASE WHEN regexp_full_match(clock, '[0-9]{1,2}:[0-9]{2}')
            THEN split_part(clock, ':', 1)::INTEGER * 60 + split_part(clock, ':', 2)::INTEGER END AS seconds_left,
       teamName AS team, parts[1] AS kind, parts[2] AS player, nullif(parts[3], '') AS other_player,
       parts[4]::INTEGER AS shot_value, parts[5]::INTEGER AS feet,
       CASE WHEN parts[6] = 'makes' THEN shot_value ELSE 0 END AS points
FROM events

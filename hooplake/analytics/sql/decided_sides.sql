-- Each game with two known, unequal scores, once from either side.
SELECT game_id, seasonStartYear AS season, gameDate, isRegular,
       unnest([homeTeam, awayTeam]) AS team, unnest([awayTeam, homeTeam]) AS opponent,
       unnest([pointsHome, pointsAway]) AS scored, unnest([pointsAway, pointsHome]) AS conceded
FROM games
WHERE pointsHome <> pointsAway

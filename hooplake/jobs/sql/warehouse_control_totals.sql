-- uses: player_boxstats
SELECT team, count(*) AS row_count, count(DISTINCT player) AS players, count(birth_date) AS dated_rows,
       sum(PTS)::BIGINT AS points, sum(minutes_played) AS minutes, min(birth_date) AS earliest_birth
FROM player_boxstats
GROUP BY team

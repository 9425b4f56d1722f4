-- uses: decided_sides
WITH counted AS (
    SELECT *, scored > conceded AS won,
           row_number() OVER (PARTITION BY season, team ORDER BY gameDate, game_id)
           - row_number() OVER (PARTITION BY season, team, scored > conceded ORDER BY gameDate, game_id) AS run
    FROM decided_sides
    WHERE isRegular AND season IS NOT NULL AND gameDate IS NOT NULL AND team <> '' AND opponent NOT IN ('', team)
), runs AS (
    SELECT *, count(*) FILTER (won) OVER (PARTITION BY season, team, won, run) AS run_wins FROM counted
)
SELECT season, team, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
       sum(scored)::BIGINT AS points_for, sum(conceded)::BIGINT AS points_against, wins / count(*) AS win_share,
       (rank() OVER (PARTITION BY season ORDER BY win_share DESC))::INTEGER AS place, max(run_wins) AS longest_win_run
FROM runs
GROUP BY season, team

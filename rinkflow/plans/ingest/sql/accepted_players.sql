-- The staged players of the roster runs that break no constraint.
-- uses: stage_players
SELECT * REPLACE (
    try_cast(birth_date AS DATE) AS birth_date,
    try_cast(jersey_number AS SMALLINT) AS jersey_number)
FROM stage_players
WHERE fetched_at NOT IN (
    SELECT fetched_at FROM stage_players
    WHERE try_cast(birth_date AS DATE)::TEXT IS DISTINCT FROM birth_date
        OR jersey_number NOT BETWEEN -32768 AND 32767
        OR length(position_code) > 10 OR length(team) > 3 OR length(shoots) > 5
)

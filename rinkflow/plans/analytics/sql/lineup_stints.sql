-- uses: seconds_on_ice
WITH lineups AS (
    SELECT game_id, period_number, team_id, at_second,
        string_agg(player_id, ',' ORDER BY player_id) AS lineup, count(*) AS player_count
    FROM seconds_on_ice
    WHERE team_id IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, at_second - row_number() OVER (
        PARTITION BY game_id, period_number, team_id, lineup ORDER BY at_second) AS stint
    FROM lineups
)
SELECT game_id, period_number, team_id,
    min(at_second) - 1 AS start_second, max(at_second) AS end_second, lineup, player_count
FROM numbered
GROUP BY game_id, period_number, team_id, lineup, player_count, stint

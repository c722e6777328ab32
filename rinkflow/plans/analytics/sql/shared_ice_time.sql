-- uses: seconds_on_ice
SELECT team_id, one.player_id AS player_a, other.player_id AS player_b,
    count(*) AS shared_seconds, count(DISTINCT game_id) AS game_count
FROM seconds_on_ice AS one
JOIN seconds_on_ice AS other USING (game_id, period_number, team_id, at_second)
WHERE one.player_id < other.player_id
GROUP BY ALL

-- Each player's shots, goals, shifts and games in the four core tables.
WITH mentions(player_id, game_id, role) AS (
    SELECT shooting_player_id, game_id, 'shooter' FROM plays
    UNION ALL SELECT scoring_player_id, game_id, 'scorer' FROM plays
    UNION ALL SELECT player_id, game_id, 'shift' FROM shifts
    UNION ALL SELECT player_id, NULL, 'listed' FROM players
)
SELECT player_id, any_value(team) AS team, count(*) FILTER (role = 'shooter') AS shooter_plays,
    count(*) FILTER (role = 'scorer') AS scorer_plays, count(*) FILTER (role = 'shift') AS shift_rows,
    count(DISTINCT game_id) AS game_count, max(game_date) FILTER (completed) AS last_game_date
FROM mentions LEFT JOIN games USING (game_id) LEFT JOIN players USING (player_id)
WHERE player_id IS NOT NULL
GROUP BY player_id

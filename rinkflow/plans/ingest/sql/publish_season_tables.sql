SELECT table_name, coalesce(season, 0) AS season, count(*) AS row_count,
    count(DISTINCT game_id) AS game_count,
    min(game_id) AS first_game_id, max(game_id) AS last_game_id
FROM (
    SELECT 'games' AS table_name, game_id FROM games
    UNION ALL SELECT 'plays', game_id FROM plays
    UNION ALL SELECT 'shifts', game_id FROM shifts
)
LEFT JOIN games USING (game_id)
GROUP BY ALL

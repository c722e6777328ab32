-- Each game's plays and shifts after one load of the completed games of all seasons.
-- given games: SELECT * REPLACE (20252026 AS season) FROM games
-- uses: load_plays, load_shifts
SELECT table_name, game_id, count(*) AS row_count, max(updated_at) AS updated_at
FROM (
    SELECT 'plays' AS table_name, game_id, updated_at FROM load_plays
    UNION ALL SELECT 'shifts', game_id, updated_at FROM load_shifts
)
GROUP BY ALL

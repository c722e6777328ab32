-- uses: rows_per_game_at_stop, rows_per_loaded_game, accepted_plays, accepted_shifts
WITH given AS (
    SELECT 'plays' AS table_name, game_id, true AS has_rows FROM accepted_plays
    UNION SELECT 'shifts', requested_game_id, true FROM accepted_shifts
)
SELECT table_name, game_id,
    CASE WHEN has_rows THEN IF(game_date < DATE '2026-02-15', 1, 2) END AS loaded_by,
    coalesce(at_stop.row_count, 0) AS rows_at_stop, coalesce(at_end.row_count, 0) AS rows_at_end,
    at_stop.updated_at AS updated_at_stop, at_end.updated_at AS updated_at_end
FROM (SELECT unnest(['plays', 'shifts']) AS table_name, game_id, game_date FROM games WHERE completed)
LEFT JOIN given USING (table_name, game_id)
LEFT JOIN rows_per_game_at_stop AS at_stop USING (table_name, game_id)
LEFT JOIN rows_per_loaded_game AS at_end USING (table_name, game_id)

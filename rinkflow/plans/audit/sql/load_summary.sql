-- uses: completed_games, accepted_plays, accepted_shifts
WITH taken AS (
    SELECT 'plays' AS table_name, game_id, response_id FROM accepted_plays
    UNION ALL SELECT 'shifts', requested_game_id, response_id FROM accepted_shifts
)
SELECT table_name, game_id,
    count(DISTINCT response_id) AS responses_loaded,
    count(response_id) AS rows_loaded,
    (sum(count(response_id)) OVER (PARTITION BY table_name))::BIGINT AS total_rows,
    count(*) OVER (PARTITION BY table_name) AS total_games
FROM (SELECT unnest(['plays', 'shifts']) AS table_name, game_id FROM completed_games)
LEFT JOIN taken USING (table_name, game_id)
GROUP BY table_name, game_id

-- uses: completed_games, all_responses
WITH missing AS (
    SELECT game_id, 'plays' AS table_name, '$.plays' AS path
    FROM completed_games ANTI JOIN plays USING (game_id)
    UNION ALL SELECT game_id, 'shifts', '$.data'
    FROM completed_games ANTI JOIN shifts USING (game_id)
)
SELECT missing.game_id, table_name, count(response_id) AS responses,
    max(fetched_at) AS last_fetched_at,
    IF(max(json_array_length(IF(failure IS NULL, body, NULL), path)) > 0, 'load', 'fetch')
        AS next_step
FROM missing
LEFT JOIN all_responses ON all_responses.game_id = missing.game_id
    AND source_table = 'raw_' || table_name
GROUP BY ALL

-- uses: all_responses, completed_games
SELECT source_table, response_id, coalesce(response.season, games.season, 0) AS season, feed,
    request_path, fetched_at, http_status, sha256(body) AS body_sha256,
    coalesce(game_id IN (FROM completed_games), false) AS on_work_list
FROM all_responses AS response LEFT JOIN games USING (game_id)

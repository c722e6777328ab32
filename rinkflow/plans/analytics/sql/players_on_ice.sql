-- uses: attempt_witnesses
SELECT game_id, event_id,
    coalesce(string_agg(player_id, ',' ORDER BY player_id) FILTER (shoots), '') AS for_players,
    coalesce(string_agg(player_id, ',' ORDER BY player_id) FILTER (NOT shoots), '')
        AS against_players,
    count(*) FILTER (shoots) AS for_count, count(*) FILTER (NOT shoots) AS against_count
FROM (SELECT DISTINCT game_id, event_id, player_id, shoots FROM attempt_witnesses)
GROUP BY ALL

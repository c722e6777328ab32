-- The plays of the responses that break no constraint, numbered in fetch order.
-- uses: stage_plays, constraint_violations
SELECT * EXCLUDE (request_rank, play_index),
    row_number() OVER (ORDER BY fetched_at, request_rank, response_id, play_index) AS fetch_order
FROM stage_plays
JOIN (SELECT DISTINCT response_id, fetched_at, request_rank FROM raw_plays) USING (response_id)
WHERE response_id NOT IN (SELECT response_id FROM constraint_violations WHERE table_name = 'plays')

-- The shifts of the responses that break no constraint, numbered in fetch order.
-- uses: stage_shifts, constraint_violations
SELECT * EXCLUDE (request_rank, element_index),
    row_number() OVER (ORDER BY fetched_at, request_rank, response_id, element_index) AS fetch_order
FROM stage_shifts
JOIN (SELECT DISTINCT response_id, fetched_at, request_rank FROM raw_shifts) USING (response_id)
WHERE response_id NOT IN (SELECT response_id FROM constraint_violations WHERE table_name = 'shifts')

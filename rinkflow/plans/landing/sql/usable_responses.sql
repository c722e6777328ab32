-- The usable responses, numbered in fetch order.
-- uses: all_responses
SELECT * EXCLUDE (body), try_cast(body AS JSON) AS doc,
    row_number() OVER (ORDER BY fetched_at, request_rank, response_id) AS fetch_order
FROM all_responses
WHERE failure IS NULL

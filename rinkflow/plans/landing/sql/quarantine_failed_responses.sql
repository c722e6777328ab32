-- uses: all_responses
SELECT source_table, response_id, feed, request_path, fetched_at, http_status, failure,
    EXISTS (
        FROM all_responses AS retry
        WHERE retry.failure IS NULL AND retry.source_table = failed.source_table
            AND retry.request_path = failed.request_path AND retry.fetched_at >= failed.fetched_at
    ) AS recovered
FROM all_responses AS failed
WHERE failure IS NOT NULL

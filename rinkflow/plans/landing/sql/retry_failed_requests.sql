-- uses: all_responses
WITH numbered AS (
    SELECT *, row_number() OVER (request ORDER BY fetched_at, request_rank, response_id) AS turn,
        count(*) OVER request AS turns
    FROM all_responses
    WINDOW request AS (PARTITION BY source_table, request_path)
)
SELECT source_table, request_path, attempt, http_status, fetch_error, sha256(body) AS body_sha256,
    failure,
    CASE WHEN failure IS NULL THEN 'done' WHEN attempt < 3 THEN 'retried' ELSE 'given_up' END
        AS outcome
FROM numbered JOIN (VALUES (1), (2), (3)) AS passes(attempt) ON turn = least(attempt, turns)
QUALIFY attempt <= coalesce(
    min(attempt) FILTER (failure IS NULL) OVER (PARTITION BY source_table, request_path), 3)

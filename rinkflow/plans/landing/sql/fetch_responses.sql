-- uses: build_requests, all_responses
SELECT asked.feed, request_key, asked.request_path,
    IF(response_id IS NULL, 404, http_status) AS http_status,
    fetch_error,
    sha256(body) AS body_sha256,
    response_id IS NOT NULL AND failure IS NULL AS usable
FROM build_requests AS asked
JOIN (VALUES
    ('club_schedule', 'raw_schedules'), ('roster', 'raw_rosters'),
    ('play_by_play', 'raw_plays'), ('shift_chart', 'raw_shifts')
) AS feeds(feed, raw_table) USING (feed)
LEFT JOIN all_responses AS answer
    ON source_table = raw_table AND answer.request_path = asked.request_path
QUALIFY row_number() OVER (PARTITION BY asked.feed, request_key
    ORDER BY fetched_at DESC, request_rank DESC, response_id DESC) = 1

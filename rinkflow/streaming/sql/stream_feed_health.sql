-- uses: all_responses
SELECT feed, date_trunc('hour', fetched_at) AS window_start, count(*) AS responses,
    count(*) FILTER (failure IN ('transport', 'http')) AS failed,
    count(*) FILTER (failure NOT IN ('transport', 'http')) AS undecodable,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM all_responses
GROUP BY ALL

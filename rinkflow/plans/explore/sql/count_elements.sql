-- uses: usable_responses
SELECT source_table, response_id, request_path, fetched_at,
    len(CASE source_table
        WHEN 'raw_plays' THEN doc->'$.plays[*]'
        WHEN 'raw_shifts' THEN doc->'$.data[*]'
        ELSE doc->'$.games[*]' END) AS elements
FROM usable_responses
WHERE source_table IN ('raw_plays', 'raw_shifts')
    OR (source_table = 'raw_daily' AND feed = 'daily_scores')

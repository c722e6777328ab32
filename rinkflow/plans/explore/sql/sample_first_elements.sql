-- uses: usable_responses
SELECT source_table, response_id, feed, coalesce(first_id::BIGINT, fallback) AS sample_id,
    first_id IS NOT NULL AS found
FROM (
    SELECT *, doc->>'$.data[0].id' AS first_id, NULL AS fallback FROM usable_responses
    WHERE source_table = 'raw_shifts'
    UNION ALL SELECT *, doc->>'$.games[0].id', NULL FROM usable_responses
    WHERE source_table = 'raw_daily' AND feed = 'daily_scores'
    UNION ALL SELECT *, doc->>'$.gameWeek[0].games[0].id', 2024021000 FROM usable_responses
    WHERE source_table = 'raw_daily' AND feed = 'week_schedule'
)

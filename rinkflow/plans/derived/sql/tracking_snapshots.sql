-- The latest usable response per tracking feed, player and day.
-- uses: usable_responses
SELECT player_id, fetched_at::DATE AS snapshot_date, feed, arg_max(doc, fetch_order) AS doc
FROM usable_responses
WHERE source_table = 'raw_tracking'
GROUP BY ALL

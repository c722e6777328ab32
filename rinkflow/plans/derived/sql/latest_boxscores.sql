-- Each game's latest usable boxscore.
-- uses: usable_responses
SELECT game_id, arg_max(doc, fetch_order) AS doc
FROM usable_responses
WHERE source_table = 'raw_boxscores'
GROUP BY game_id

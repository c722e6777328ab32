-- The plays of each game's latest usable response.
-- uses: usable_responses
SELECT game_id, arg_max(doc, fetch_order)->'$.plays[*]' AS plays
FROM usable_responses
WHERE source_table = 'raw_plays'
GROUP BY game_id

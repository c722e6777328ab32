-- uses: usable_responses
SELECT game_id,
    min(fetched_at) FILTER (source_table = 'raw_plays') AS plays_at,
    min(fetched_at) FILTER (source_table = 'raw_shifts') AS shifts_at,
    min(fetched_at) FILTER (source_table = 'raw_boxscores') AS boxscore_at,
    IF(count(DISTINCT source_table) = 3, greatest(plays_at, shifts_at, boxscore_at), NULL)
        AS ready_at
FROM usable_responses
WHERE CASE source_table
    WHEN 'raw_plays' THEN json_array_length(doc, '$.plays') > 0
    WHEN 'raw_shifts' THEN json_array_length(doc, '$.data') > 0
    WHEN 'raw_boxscores' THEN (doc->>'gameState') IN ('OFF', 'FINAL')
END
GROUP BY game_id

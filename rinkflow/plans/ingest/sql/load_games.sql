-- uses: merged_games
SELECT * EXCLUDE (source_table, from_stored) FROM merged_games
WHERE source_table = 'raw_schedules' AND from_stored

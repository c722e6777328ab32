-- uses: staged_games
SELECT * EXCLUDE (source_table, requested_season) FROM staged_games
WHERE source_table = 'raw_schedules'

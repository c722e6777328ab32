-- uses: completed_games
SELECT * EXCLUDE (created_at, updated_at) FROM shifts
WHERE game_id IN (FROM completed_games) AND period_number = 3

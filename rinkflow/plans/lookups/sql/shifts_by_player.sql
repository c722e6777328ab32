SELECT * EXCLUDE (created_at, updated_at) FROM shifts
WHERE player_id IN (SELECT player_id FROM players WHERE position_code = 'C')

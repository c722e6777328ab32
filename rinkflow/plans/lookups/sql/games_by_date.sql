SELECT * EXCLUDE (created_at, updated_at) FROM games
WHERE season = 20252026 AND game_date BETWEEN '2026-01-01' AND '2026-03-15'

SELECT game_id FROM games WHERE season = 20252026 AND completed

SELECT * EXCLUDE (created_at, updated_at) FROM players
WHERE team IN (SELECT team FROM clubs) AND position_code IN ('D', 'G')

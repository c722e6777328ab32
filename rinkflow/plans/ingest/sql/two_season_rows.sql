-- The rows of the four tables as text, after loading the seasons 20242025 and 20252026.
-- uses: load_games, load_players
-- given games: SELECT * REPLACE (IF(season = 20242025, 20252026, season) AS season) FROM load_games
-- uses: load_plays, load_shifts
WITH listed(table_name, row_key, texts, created_at, updated_at) AS (
    SELECT 'games', game_id::TEXT, [UNPACK(COLUMNS(*)::TEXT)], created_at, updated_at
    FROM load_games
    UNION ALL
    SELECT 'players', player_id::TEXT, [UNPACK(COLUMNS(*)::TEXT)], created_at, updated_at
    FROM load_players
    UNION ALL
    SELECT 'plays', game_id || '/' || event_id, [UNPACK(COLUMNS(*)::TEXT)], created_at, updated_at
    FROM load_plays
    UNION ALL
    SELECT 'shifts', shift_id::TEXT, [UNPACK(COLUMNS(*)::TEXT)], created_at, updated_at
    FROM load_shifts
)
SELECT * EXCLUDE (texts),
    array_to_string([coalesce(text, '(null)') FOR text IN texts[:-3]], '|') AS row_text
FROM listed

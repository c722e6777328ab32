-- uses: load_games, load_players, accepted_plays, accepted_shifts
WITH work_list AS (SELECT game_id FROM load_games WHERE season = 20252026 AND completed),
new_games AS (
    SELECT * EXCLUDE (created_at, updated_at) FROM load_games
    EXCEPT SELECT * EXCLUDE (created_at, updated_at) FROM games
),
new_players AS (
    SELECT * EXCLUDE (created_at, updated_at) FROM load_players
    EXCEPT SELECT * EXCLUDE (created_at, updated_at) FROM players
),
new_plays AS (
    SELECT * EXCLUDE (response_id, fetched_at, fetch_order) FROM accepted_plays
    WHERE game_id IN (FROM work_list)
    QUALIFY fetch_order = max(fetch_order) OVER (PARTITION BY game_id, event_id)
    EXCEPT SELECT * EXCLUDE (created_at, updated_at) FROM plays
),
new_shifts AS (
    SELECT * EXCLUDE (response_id, requested_game_id, fetched_at, fetch_order) FROM accepted_shifts
    WHERE requested_game_id IN (FROM work_list)
    QUALIFY fetch_order = max(fetch_order) OVER (PARTITION BY shift_id)
    EXCEPT SELECT * EXCLUDE (created_at, updated_at) FROM shifts
),
counts(table_name, stored, differing, inserted) AS (
    SELECT 'games', (SELECT count(*) FROM games), count(*),
        count(*) FILTER (game_id NOT IN (SELECT game_id FROM games)) FROM new_games
    UNION ALL SELECT 'players', (SELECT count(*) FROM players), count(*),
        count(*) FILTER (player_id NOT IN (SELECT player_id FROM players)) FROM new_players
    UNION ALL SELECT 'plays', (SELECT count(*) FROM plays), count(*),
        count(*) FILTER ([game_id, event_id] NOT IN (SELECT [game_id, event_id] FROM plays))
        FROM new_plays
    UNION ALL SELECT 'shifts', (SELECT count(*) FROM shifts), count(*),
        count(*) FILTER (shift_id NOT IN (SELECT shift_id FROM shifts)) FROM new_shifts
)
SELECT table_name, stored AS rows_before, stored + inserted AS rows_after,
    inserted AS rows_inserted, differing - inserted AS rows_changed
FROM counts

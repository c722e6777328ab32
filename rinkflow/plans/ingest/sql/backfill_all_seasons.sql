-- uses: merged_games, accepted_players, accepted_plays, accepted_shifts
WITH new_games AS (FROM merged_games WHERE source_table = 'raw_schedules' AND NOT from_stored),
new_shifts AS (
    FROM accepted_shifts
    WHERE requested_game_id IN (SELECT game_id FROM new_games WHERE completed)
    QUALIFY fetch_order = max(fetch_order) OVER (PARTITION BY shift_id)
)
SELECT game_id, season, completed,
    (SELECT count(DISTINCT event_id) FROM accepted_plays
        WHERE game_id = game.game_id AND game.completed) AS play_rows,
    (SELECT count(*) FROM new_shifts WHERE game_id = game.game_id) AS shift_rows,
    (SELECT count(DISTINCT player_id) FROM new_shifts SEMI JOIN accepted_players USING (player_id)
        WHERE game_id = game.game_id) AS known_players
FROM new_games AS game

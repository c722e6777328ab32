-- uses: completed_games
SELECT game_id, event_id, sort_order, period_number, time_in_period, event_type,
    event_owner_team_id, strength, x_coord, y_coord, distance, shot_type
FROM plays
WHERE game_id IN (FROM completed_games) AND event_type IN ('goal', 'shot-on-goal')

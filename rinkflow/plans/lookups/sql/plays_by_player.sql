FROM (
    SELECT game_id, event_id, unnest(['shooter', 'scorer']) AS player_role,
        unnest([shooting_player_id, scoring_player_id]) AS player_id,
        event_type, period_number, time_in_period, shot_type, strength, distance
    FROM plays
)
WHERE player_id IN (SELECT player_id FROM players WHERE position_code = 'D')

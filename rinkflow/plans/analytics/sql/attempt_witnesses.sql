-- Each attempt that has a team and a time, with each player on the ice, or once with none.
-- uses: shot_attempts, seconds_on_ice
SELECT game_id, event_id, event_type, situation_code, on_ice.player_id, team_id,
    team_id = event_owner_team_id AS shoots
FROM shot_attempts
LEFT JOIN (FROM seconds_on_ice WHERE team_id IS NOT NULL) AS on_ice
    USING (game_id, period_number, at_second)
WHERE at_second IS NOT NULL AND event_owner_team_id IS NOT NULL

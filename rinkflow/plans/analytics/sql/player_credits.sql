-- One row each time that a play, outside a shootout, adds to one of a player's statistics.
SELECT game_id, event_owner_team_id AS team_id, earned.key AS credit, earned.value AS player_id
FROM plays, unnest(map_entries(CASE event_type
    WHEN 'goal' THEN MAP {
        'goals': scoring_player_id, 'shots_on_goal': scoring_player_id,
        'assists': assist1_player_id}
    WHEN 'shot-on-goal' THEN MAP {'shots_on_goal': shooting_player_id}
    WHEN 'hit' THEN MAP {'hits': hitting_player_id}
    WHEN 'blocked-shot' THEN MAP {'blocks': blocking_player_id}
    WHEN 'faceoff' THEN MAP {'faceoff_wins': winning_player_id, 'faceoff_losses': losing_player_id}
    WHEN 'giveaway' THEN MAP {'giveaways': plays.player_id}
    WHEN 'takeaway' THEN MAP {'takeaways': plays.player_id}
END)) AS credits(earned)
WHERE period_type IS DISTINCT FROM 'SO' AND earned.value IS NOT NULL
UNION ALL
SELECT game_id, event_owner_team_id, 'assists', assist2_player_id FROM plays
WHERE period_type IS DISTINCT FROM 'SO' AND event_type = 'goal' AND assist2_player_id IS NOT NULL

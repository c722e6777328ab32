-- A link from the scorer of each goal to each other player who assisted.
SELECT scoring_player_id AS source, target
FROM plays, unnest([assist1_player_id, assist2_player_id]) AS assists(target)
WHERE event_type = 'goal' AND period_type IS DISTINCT FROM 'SO' AND source != target

-- uses: shot_attempts
SELECT season, goalie_in_net_id AS goalie_id,
    count(*) AS shots, count(*) FILTER (event_type = 'goal') AS goals,
    (shots - goals) / shots AS save_rate,
    count(*) FILTER (strength = 'PP') AS pp_shots,
    count(*) FILTER (strength = 'PP' AND event_type = 'goal') AS pp_goals,
    (pp_shots - pp_goals) / nullif(pp_shots, 0) AS pp_save_rate,
    avg(distance) AS mean_distance
FROM shot_attempts JOIN games USING (game_id)
WHERE event_type IN ('shot-on-goal', 'goal') AND goalie_in_net_id IS NOT NULL
GROUP BY season, goalie_in_net_id

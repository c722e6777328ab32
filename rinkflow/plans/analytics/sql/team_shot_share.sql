-- uses: shot_attempts
SELECT *, (sum(attempts) OVER (PARTITION BY game_id) - attempts)::BIGINT AS attempts_against,
    attempts / (attempts + attempts_against) AS attempt_share
FROM (
    SELECT game_id, event_owner_team_id AS team_id, count(*) AS attempts,
        count(*) FILTER (event_type != 'blocked-shot') AS unblocked,
        count(*) FILTER (event_type IN ('shot-on-goal', 'goal')) AS on_goal,
        count(*) FILTER (event_type = 'goal') AS goals,
        count(*) FILTER (event_type = 'goal' AND strength = 'PP') AS pp_goals,
        count(*) FILTER (event_type = 'goal' AND strength = 'SH') AS sh_goals
    FROM shot_attempts
    WHERE event_owner_team_id IS NOT NULL
    GROUP BY ALL
)

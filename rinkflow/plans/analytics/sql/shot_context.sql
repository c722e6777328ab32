-- uses: timed_plays
WITH ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY game_id ORDER BY period_number, sort_order NULLS LAST, event_id) AS place
    FROM timed_plays
)
SELECT shot.game_id, shot.event_id, previous.event_type AS previous_type,
    shot.at_second - previous.at_second AS seconds_since,
    coalesce(previous_type = 'shot-on-goal' AND seconds_since BETWEEN 0 AND 3
        AND previous.event_owner_team_id = shot.event_owner_team_id, false) AS rebound,
    CASE WHEN shot.event_owner_team_id IS NOT NULL THEN (
        SELECT count(*) FILTER (goal.event_owner_team_id = shot.event_owner_team_id)
            - count(*) FILTER (goal.event_owner_team_id != shot.event_owner_team_id)
        FROM ordered AS goal
        WHERE goal.game_id = shot.game_id AND goal.place < shot.place
            AND goal.is_attempt AND goal.event_type = 'goal'
    ) END AS owner_lead
FROM ordered AS shot
LEFT JOIN ordered AS previous ON previous.game_id = shot.game_id
    AND previous.period_number = shot.period_number AND previous.place = shot.place - 1
WHERE shot.is_attempt

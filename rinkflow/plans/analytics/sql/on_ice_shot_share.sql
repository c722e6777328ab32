-- uses: attempt_witnesses
SELECT player_id, team_id,
    count(*) FILTER (shoots) AS attempts_for, count(*) FILTER (NOT shoots) AS attempts_against,
    count(*) FILTER (shoots AND event_type = 'goal') AS goals_for,
    count(*) FILTER (NOT shoots AND event_type = 'goal') AS goals_against,
    avg(shoots::INT) AS attempt_share
FROM attempt_witnesses
WHERE situation_code = '1551' AND player_id IS NOT NULL
GROUP BY ALL

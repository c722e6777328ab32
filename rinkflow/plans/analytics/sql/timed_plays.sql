-- Each play with its clock as seconds where it is readable, and whether it is a shot attempt.
SELECT *,
    CASE WHEN time_in_period SIMILAR TO '[0-9]{1,3}:[0-5][0-9]'
        THEN time_in_period[:-4]::BIGINT * 60 + time_in_period[-2:]::BIGINT END AS at_second,
    event_type IN ('shot-on-goal', 'goal', 'missed-shot', 'blocked-shot')
        AND period_type IS DISTINCT FROM 'SO' AS is_attempt
FROM plays

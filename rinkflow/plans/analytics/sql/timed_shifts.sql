-- Each shift with its three clocks as seconds where they are readable.
SELECT * EXCLUDE (clocks),
    clocks[1] AS start_second, clocks[2] AS end_second, clocks[3] AS stated_seconds
FROM (
    SELECT *, [
        CASE WHEN clock SIMILAR TO '[0-9]{1,3}:[0-5][0-9]'
            THEN clock[:-4]::BIGINT * 60 + clock[-2:]::BIGINT END
        FOR clock IN [start_time, end_time, duration]] AS clocks
    FROM shifts
)

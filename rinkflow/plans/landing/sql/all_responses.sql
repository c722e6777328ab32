-- Every response once, with the reason why it is unusable, if there is one.
SELECT *, CASE
    WHEN fetch_error IS NOT NULL OR http_status IS NULL THEN 'transport'
    WHEN http_status >= 400 THEN 'http'
    WHEN body IS NULL OR body = '' THEN 'empty'
    WHEN NOT json_valid(body) THEN 'malformed'
    WHEN json_type(body) != 'OBJECT' THEN 'not_object'
END AS failure
FROM (
    SELECT 'raw_schedules' AS source_table, * FROM raw_schedules
    UNION BY NAME SELECT 'raw_rosters' AS source_table, * FROM raw_rosters
    UNION BY NAME SELECT 'raw_plays' AS source_table, * FROM raw_plays
    UNION BY NAME SELECT 'raw_shifts' AS source_table, * FROM raw_shifts
    UNION BY NAME SELECT 'raw_boxscores' AS source_table, * FROM raw_boxscores
    UNION BY NAME SELECT 'raw_tracking' AS source_table, * FROM raw_tracking
    UNION BY NAME SELECT 'raw_daily' AS source_table, * FROM raw_daily
)

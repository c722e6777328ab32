-- uses: stage_plays, stage_shifts
WITH play_values AS (
    FROM (SELECT game_id AS requested, response_id AS response, play_index AS element,
        COLUMNS(*)::TEXT FROM stage_plays)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (requested, response, element)))
),
shift_values AS (
    FROM (SELECT requested_game_id AS requested, response_id AS response, element_index AS element,
        COLUMNS(*)::TEXT FROM stage_shifts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (requested, response, element)))
),
typed AS (
    SELECT 'plays' AS table_name, * FROM play_values JOIN (DESCRIBE plays) USING (column_name)
    UNION ALL SELECT 'shifts', * FROM shift_values JOIN (DESCRIBE shifts) USING (column_name)
)
SELECT table_name, response AS response_id, element AS element_index, column_name,
    requested AS game_id,
    CASE
        WHEN value IS NULL AND column_name IN IF(
            table_name = 'plays',
            ['event_id', 'period_number', 'time_in_period', 'event_type'],
            ['shift_id', 'game_id', 'player_id', 'period_number', 'start_time', 'end_time'])
            THEN 'missing'
        WHEN length(value)
            > MAP {'situation_code': 4, 'zone_code': 1, 'team_abbrev': 3}[column_name]
            THEN 'too_long'
        WHEN value IS NOT NULL AND (
            column_type = 'SMALLINT' AND try_cast(value AS SMALLINT) IS NULL
            OR column_type = 'INTEGER' AND try_cast(value AS INTEGER) IS NULL)
            THEN 'out_of_range'
    END AS violation
FROM typed
WHERE violation IS NOT NULL

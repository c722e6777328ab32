-- uses: accepted_shifts, completed_games
SELECT * EXCLUDE (response_id, requested_game_id, fetched_at, fetch_order) REPLACE (
    period_number::SMALLINT AS period_number, shift_number::SMALLINT AS shift_number,
    type_code::SMALLINT AS type_code, detail_code::SMALLINT AS detail_code,
    event_number::INT AS event_number, first_value(created_at) OVER writes AS created_at)
FROM (
    FROM shifts
    UNION ALL BY NAME
    SELECT *, fetched_at AS created_at, fetched_at AS updated_at FROM accepted_shifts
    WHERE requested_game_id IN (FROM completed_games)
)
WINDOW writes AS (PARTITION BY shift_id ORDER BY fetch_order NULLS FIRST)
QUALIFY lead(shift_id) OVER writes IS NULL

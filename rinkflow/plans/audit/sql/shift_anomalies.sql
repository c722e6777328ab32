-- uses: timed_shifts
WITH pairs AS (
    SELECT one.*, other.shift_id AS other_id,
        (one.start_second, one.end_second) = (other.start_second, other.end_second) AS same_times
    FROM timed_shifts AS one JOIN timed_shifts AS other USING (game_id, period_number, player_id)
    WHERE one.start_second < one.end_second AND other.start_second < other.end_second
        AND one.start_second < other.end_second AND other.start_second < one.end_second
)
SELECT shift_id, 'unreadable' AS problem, game_id, player_id FROM timed_shifts
WHERE start_second IS NULL OR end_second IS NULL
UNION SELECT shift_id, 'reversed', game_id, player_id FROM timed_shifts
WHERE end_second < start_second
UNION SELECT shift_id, 'wrong_duration', game_id, player_id FROM timed_shifts
WHERE start_second <= end_second AND stated_seconds != end_second - start_second
UNION SELECT shift_id, 'duplicate', game_id, player_id FROM pairs
WHERE same_times AND other_id < shift_id
UNION SELECT shift_id, 'overlap', game_id, player_id FROM pairs WHERE NOT same_times

-- Every second that a shift covers, once per player and team.
-- uses: timed_shifts
SELECT DISTINCT game_id, period_number, team_id, player_id,
    unnest(range(start_second + 1, end_second + 1)) AS at_second
FROM timed_shifts

-- uses: seconds_on_ice, timed_shifts
WITH numbered AS (
    SELECT *, at_second - row_number() OVER (
        PARTITION BY game_id, period_number, player_id ORDER BY at_second) AS spell
    FROM (SELECT DISTINCT * EXCLUDE (team_id) FROM seconds_on_ice)
),
lengths AS (
    SELECT game_id, player_id, count(*) AS spell_length FROM numbered
    GROUP BY game_id, period_number, player_id, spell
),
listed AS (
    SELECT game_id, player_id, count(*) AS shift_rows FROM timed_shifts
    WHERE start_second < end_second
    GROUP BY ALL
)
SELECT game_id, player_id, shift_rows, count(*) AS spells,
    sum(spell_length)::BIGINT AS ice_seconds, max(spell_length) AS longest_spell
FROM listed JOIN lengths USING (game_id, player_id)
GROUP BY ALL

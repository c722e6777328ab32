-- The exact counts that approx_active_players estimates.
SELECT span_name, count(*) AS shift_count, count(DISTINCT player_id) AS active_players
FROM shifts JOIN games USING (game_id),
    unnest([strftime(game_date, '%Y-%m'), season::TEXT, 'all']) AS spans(span_name)
GROUP BY span_name

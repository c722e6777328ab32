-- uses: timed_shifts
SELECT coalesce(position_code, 'unknown') AS position_code, period_number, count(*) AS shift_count,
    quantile_disc(end_second - start_second, 0.5) AS p50,
    quantile_disc(end_second - start_second, 0.9) AS p90,
    quantile_disc(end_second - start_second, 0.99) AS p99
FROM timed_shifts LEFT JOIN players USING (player_id)
WHERE start_second < end_second
GROUP BY 1, 2

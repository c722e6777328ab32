-- uses: shot_attempts
SELECT coalesce(shot_type, 'unknown') AS shot_type,
    floor(abs(x_coord::INT) / 5)::INT AS cell_x,
    floor(IF(x_coord < 0, -y_coord::INT, y_coord) / 5)::INT AS cell_y,
    count(*) AS shots, count(*) FILTER (event_type = 'goal') AS goals,
    goals / shots AS goal_rate, avg(distance) AS mean_distance
FROM shot_attempts
WHERE event_type != 'blocked-shot' AND zone_code = 'O'
    AND x_coord IS NOT NULL AND y_coord IS NOT NULL
GROUP BY 1, 2, 3

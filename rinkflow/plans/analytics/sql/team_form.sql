-- uses: team_results
WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY season, team ORDER BY game_date, game_id) AS game_number,
        row_number() OVER (PARTITION BY season, team, won ORDER BY game_date, game_id) AS alike
    FROM team_results
)
SELECT game_id, team, season, game_number, won,
    (game_date - lag(game_date) OVER last_ten)::INT AS rest_days,
    count(*) FILTER (won) OVER last_ten AS prior_wins,
    coalesce(sum(goals_for::INT - goals_against) OVER last_ten, 0)::BIGINT AS prior_goal_diff,
    IF(won, 1, -1) * row_number() OVER (
        PARTITION BY season, team, won, game_number - alike ORDER BY game_number) AS streak
FROM numbered
WINDOW last_ten AS (
    PARTITION BY season, team ORDER BY game_number ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)

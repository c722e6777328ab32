-- uses: accepted_plays, completed_games
SELECT * EXCLUDE (response_id, fetched_at, fetch_order) REPLACE (
    sort_order::INT AS sort_order, period_number::SMALLINT AS period_number,
    type_code::SMALLINT AS type_code, x_coord::SMALLINT AS x_coord, y_coord::SMALLINT AS y_coord,
    distance::SMALLINT AS distance, away_sog::SMALLINT AS away_sog, home_sog::SMALLINT AS home_sog,
    scoring_player_total::SMALLINT AS scoring_player_total,
    assist1_player_total::SMALLINT AS assist1_player_total,
    assist2_player_total::SMALLINT AS assist2_player_total,
    away_score::SMALLINT AS away_score, home_score::SMALLINT AS home_score,
    first_value(created_at) OVER writes AS created_at)
FROM (
    FROM plays
    UNION ALL BY NAME
    SELECT *, fetched_at AS created_at, fetched_at AS updated_at FROM accepted_plays
    WHERE game_id IN (FROM completed_games)
)
WINDOW writes AS (PARTITION BY game_id, event_id ORDER BY fetch_order NULLS FIRST)
QUALIFY lead(event_id) OVER writes IS NULL

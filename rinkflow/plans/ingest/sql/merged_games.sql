-- The games table after loading each source, with and without the stored games to start from.
-- uses: staged_games
WITH accepted AS (
    SELECT * EXCLUDE (requested_season) REPLACE (try_cast(game_date AS DATE) AS game_date),
        fetched_at AS created_at, fetched_at AS updated_at
    FROM staged_games AS staged
    QUALIFY NOT bool_or(
        try_cast(staged.game_date AS DATE)::TEXT IS DISTINCT FROM staged.game_date
        OR length(home_team) > 3 OR length(away_team) > 3
        OR coalesce(home_score, 0) NOT BETWEEN -32768 AND 32767
        OR coalesce(away_score, 0) NOT BETWEEN -32768 AND 32767
    ) OVER (PARTITION BY source_table, fetched_at, requested_season)
),
versions AS (
    SELECT *, unnest([true, false]) AS from_stored FROM accepted
    UNION ALL BY NAME
    SELECT *, unnest(['raw_schedules', 'raw_daily']) AS source_table, true AS from_stored FROM games
)
SELECT source_table, from_stored, game_id, season, game_date, start_time, venue,
    home_team, (last_value(home_score) OVER runs)::SMALLINT AS home_score,
    away_team, (last_value(away_score) OVER runs)::SMALLINT AS away_score,
    last_value(overtime) OVER runs AS overtime,
    last_value(shootout) OVER runs AS shootout,
    last_value(completed) OVER runs AS completed,
    created_at, last_value(updated_at) OVER runs AS updated_at
FROM versions
WINDOW runs AS (PARTITION BY source_table, from_stored, game_id
    ORDER BY fetched_at NULLS FIRST, season ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER runs = 1

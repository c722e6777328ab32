-- uses: stage_games
WITH listed AS (
    FROM stage_games
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, season DESC) = 1
),
compared AS (
    SELECT game_id,
        unnest(['game_date', 'start_time', 'venue']) AS column_name,
        unnest([games.game_date::TEXT, games.start_time, games.venue]) AS stored_value,
        unnest([listed.game_date, listed.start_time, listed.venue]) AS listed_value,
        fetched_at
    FROM games JOIN listed USING (game_id)
)
FROM compared WHERE stored_value IS DISTINCT FROM listed_value

-- uses: accepted_players
SELECT * EXCLUDE (fetched_at) REPLACE (first_value(created_at) OVER runs AS created_at)
FROM (
    FROM players
    UNION ALL BY NAME
    SELECT *, fetched_at AS created_at, fetched_at AS updated_at FROM accepted_players
)
WINDOW runs AS (PARTITION BY player_id ORDER BY fetched_at NULLS FIRST)
QUALIFY lead(player_id) OVER runs IS NULL

-- uses: accepted_players
WITH stretches AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY fetched_at)
        - row_number() OVER (
            PARTITION BY player_id, team, position_code, jersey_number ORDER BY fetched_at
        ) AS stretch
    FROM accepted_players
)
SELECT player_id, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY player_id ORDER BY min(fetched_at)) AS valid_to,
    team, position_code, jersey_number, count(*) AS observations
FROM stretches
GROUP BY player_id, team, position_code, jersey_number, stretch

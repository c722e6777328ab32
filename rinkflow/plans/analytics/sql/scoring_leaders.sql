-- uses: player_credits
SELECT season, team_id,
    (row_number() OVER (PARTITION BY season, team_id
        ORDER BY points DESC, goals DESC, player_id))::INT AS team_rank,
    player_id, goals, points - goals AS assists, points
FROM (
    SELECT season, team_id, player_id,
        count(*) FILTER (credit = 'goals') AS goals, count(*) AS points
    FROM player_credits JOIN games USING (game_id)
    WHERE credit IN ('goals', 'assists') AND team_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY team_rank <= 3

-- uses: team_results
SELECT *, (rank() OVER (PARTITION BY season, league_id
    ORDER BY points DESC, wins DESC, goals_for - goals_against DESC))::INT AS league_rank
FROM (
    SELECT season, team, league_id, count(*) AS games_played,
        count(*) FILTER (won) AS wins,
        count(*) FILTER (NOT won AND overtime IS NOT TRUE) AS losses,
        count(*) FILTER (NOT won AND overtime) AS overtime_losses,
        2 * wins + overtime_losses AS points,
        sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against
    FROM team_results LEFT JOIN clubs USING (team)
    GROUP BY season, team, league_id
)

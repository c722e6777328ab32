-- uses: player_ice_time, timed_shifts
WITH played AS (SELECT * FROM plays WHERE period_type IS DISTINCT FROM 'SO'),
credits AS (
    SELECT game_id, scoring_player_id AS player_id, 'goal' AS kind
    FROM played WHERE event_type = 'goal'
    UNION ALL SELECT game_id, unnest([assist1_player_id, assist2_player_id]), 'assist'
    FROM played WHERE event_type = 'goal'
    UNION ALL SELECT game_id, shooting_player_id, 'shot'
    FROM played WHERE event_type = 'shot-on-goal'
    UNION ALL SELECT game_id, player_id, 'shift' FROM player_ice_time
),
lines AS (
    SELECT game_id, player_id, count(*) FILTER (kind = 'goal') AS goals,
        count(*) FILTER (kind = 'assist') AS assists,
        count(*) FILTER (kind IN ('goal', 'shot')) AS shots_on_goal
    FROM credits WHERE player_id IS NOT NULL GROUP BY ALL
),
teams AS (
    SELECT game_id, player_id, team_abbrev FROM timed_shifts
    WHERE start_second < end_second AND team_abbrev IS NOT NULL
    GROUP BY game_id, player_id, team_abbrev
    QUALIFY row_number() OVER (
        PARTITION BY game_id, player_id ORDER BY count(*) DESC, team_abbrev) = 1
)
SELECT player_id, game_id, season, game_date, last_name, team_abbrev AS team,
    CASE WHEN team_abbrev = home_team THEN 'home' WHEN team_abbrev = away_team THEN 'away' END
        AS side,
    CASE side WHEN 'home' THEN away_team WHEN 'away' THEN home_team END AS opponent,
    goals, assists, shots_on_goal, coalesce(ice_seconds, 0) AS ice_seconds
FROM lines
JOIN games USING (game_id)
LEFT JOIN players USING (player_id)
LEFT JOIN teams USING (game_id, player_id)
LEFT JOIN player_ice_time USING (game_id, player_id)

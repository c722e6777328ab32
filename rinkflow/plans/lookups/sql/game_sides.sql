-- Each game as either of its teams sees it.
SELECT game_id, 'home' AS side, home_team AS team, away_team AS opponent, season, game_date,
    home_score AS goals_for, away_score AS goals_against, completed, overtime
FROM games
UNION ALL
SELECT game_id, 'away', away_team, home_team, season, game_date,
    away_score, home_score, completed, overtime
FROM games

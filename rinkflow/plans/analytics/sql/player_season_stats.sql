-- uses: player_credits
SELECT season, player_id, last_name,
    count(*) FILTER (credit = 'goals') AS goals,
    count(*) FILTER (credit = 'assists') AS assists,
    goals + assists AS points,
    count(*) FILTER (credit = 'shots_on_goal') AS shots_on_goal,
    count(*) FILTER (credit = 'hits') AS hits,
    count(*) FILTER (credit = 'blocks') AS blocks,
    count(*) FILTER (credit = 'faceoff_wins') AS faceoff_wins,
    count(*) FILTER (credit = 'faceoff_losses') AS faceoff_losses,
    faceoff_wins / nullif(faceoff_wins + faceoff_losses, 0) AS faceoff_rate,
    count(*) FILTER (credit = 'giveaways') AS giveaways,
    count(*) FILTER (credit = 'takeaways') AS takeaways
FROM player_credits JOIN games USING (game_id) LEFT JOIN players USING (player_id)
GROUP BY season, player_id, last_name

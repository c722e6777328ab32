-- uses: boxscore_skaters, player_credits
WITH figures AS (
    SELECT game_id, player_id,
        unnest(['goals', 'assists', 'sog', 'hits']) AS stat_name,
        unnest(['goals', 'assists', 'shots_on_goal', 'hits']) AS credit,
        unnest([goals, assists, sog, hits]) AS boxscore_value
    FROM boxscore_skaters SEMI JOIN plays USING (game_id)
    WHERE game_state IN ('OFF', 'FINAL')
)
SELECT game_id, player_id, stat_name, boxscore_value, count(player_credits.credit) AS plays_value
FROM figures LEFT JOIN player_credits USING (game_id, player_id, credit)
GROUP BY ALL
HAVING boxscore_value != plays_value

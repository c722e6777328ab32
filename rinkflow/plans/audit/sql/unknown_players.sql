WITH mentions AS (
    SELECT game_id, true AS in_play, unnest([
        player_id, goalie_in_net_id, winning_player_id, losing_player_id, hitting_player_id,
        hittee_player_id, shooting_player_id, scoring_player_id, assist1_player_id,
        assist2_player_id, blocking_player_id]) AS player_id
    FROM plays
    UNION ALL SELECT game_id, false, player_id FROM shifts
)
SELECT player_id,
    count(*) FILTER (in_play) AS play_mentions, count(*) FILTER (NOT in_play) AS shift_mentions,
    count(DISTINCT game_id) AS game_count, max(game_id) AS last_game_id
FROM mentions ANTI JOIN players USING (player_id)
WHERE player_id IS NOT NULL
GROUP BY player_id

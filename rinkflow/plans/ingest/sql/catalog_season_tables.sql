-- uses: player_activity, refreshed_player_activity
SELECT 'before' AS phase, * FROM player_activity
UNION ALL SELECT 'after', * FROM refreshed_player_activity

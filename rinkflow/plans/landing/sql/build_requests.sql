-- uses: completed_games
WITH leagues AS (SELECT DISTINCT league_id FROM clubs WHERE league_id IS NOT NULL),
tracked AS (
    SELECT player_id, unnest(IF(
        position_code = 'G',
        ['goalie_detail', 'goalie_shot_locations', 'goalie_5v5'],
        ['skater_detail', 'skater_comparison'])) AS feed
    FROM players
)
SELECT 'club_schedule' AS feed, team AS request_key,
    'club-schedule-season/' || team || '/20252026' AS request_path FROM clubs
UNION ALL SELECT 'roster', team, 'roster/' || team || '/current' FROM clubs
UNION ALL SELECT 'play_by_play', game_id::TEXT, 'gamecenter/' || game_id || '/play-by-play'
    FROM completed_games
UNION ALL SELECT 'shift_chart', game_id::TEXT, 'shiftcharts?gameId=' || game_id FROM completed_games
UNION ALL SELECT 'boxscore', game_id::TEXT, 'gamecenter/' || game_id || '/boxscore'
    FROM completed_games
UNION ALL SELECT feed, player_id::TEXT,
    'tracking/' || replace(feed, '_', '-') || '/' || player_id || '/now' FROM tracked
UNION ALL SELECT 'week_schedule', league_id::TEXT, 'schedule/2026-03-25?league=' || league_id
    FROM leagues
UNION ALL SELECT 'daily_scores', league_id::TEXT, 'score/2026-03-25?league=' || league_id
    FROM leagues
UNION ALL SELECT 'odds', league_id::TEXT, 'partner-game/21/now?league=' || league_id FROM leagues

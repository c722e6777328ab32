-- uses: sample_first_elements, sample_roster_players
WITH games AS (
    SELECT sample_id::TEXT AS id FROM sample_first_elements
    WHERE source_table = 'raw_daily' AND feed = 'week_schedule'
),
tracked AS (
    SELECT skater_id::TEXT AS id, unnest(['skater_detail', 'skater_comparison']) AS feed
    FROM sample_roster_players
    UNION SELECT goalie_id::TEXT, unnest(['goalie_detail', 'goalie_shot_locations', 'goalie_5v5'])
    FROM sample_roster_players
)
SELECT feed, id AS request_key,
    'tracking/' || replace(feed, '_', '-') || '/' || id || '/now' AS request_path
FROM tracked
WHERE id IS NOT NULL
UNION SELECT 'play_by_play', id, 'gamecenter/' || id || '/play-by-play' FROM games
UNION SELECT 'shift_chart', id, 'shiftcharts?gameId=' || id FROM games
UNION SELECT 'boxscore', id, 'gamecenter/' || id || '/boxscore' FROM games

-- Each skater's and each goalie's last line in each game's latest boxscore.
-- uses: latest_boxscores
SELECT game_id, (line->>'playerId')::BIGINT AS player_id, side, list = 'goalies' AS is_goalie,
    doc, line
FROM latest_boxscores,
    unnest(['home', 'away']) WITH ORDINALITY AS sides(side, side_place),
    unnest(['forwards', 'defense', 'goalies']) WITH ORDINALITY AS lists(list, list_place),
    unnest(doc->('$.playerByGameStats.' || side || 'Team.' || list)->'$[*]')
        WITH ORDINALITY AS listed(line, place)
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, player_id, is_goalie
    ORDER BY side_place DESC, list_place DESC, place DESC) = 1

-- Each entry of the lists of recent games in skaters' and goalies' snapshots.
-- uses: tracking_snapshots
SELECT player_id, snapshot_date, (place - 1)::INT AS list_index,
    try_cast(regexp_extract(game->>'gameCenterLink', '/([0-9]{1,18})$', 1) AS BIGINT) AS game_id,
    CASE WHEN (game->>'gameDate') SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
        THEN try_cast(game->>'gameDate' AS DATE) END AS game_date,
    (game->>'playerOnHomeTeam')::BOOLEAN AS is_home,
    CASE WHEN is_home THEN game->>'$.awayTeam.abbrev'
        WHEN NOT is_home THEN game->>'$.homeTeam.abbrev' END AS opponent,
    feed, game
FROM tracking_snapshots,
    unnest(CASE feed
        WHEN 'skater_comparison' THEN doc->'$.skatingDistanceLast10[*]'
        WHEN 'goalie_5v5' THEN doc->'$.savePctg5v5Last10[*]'
    END) WITH ORDINALITY AS listed(game, place)

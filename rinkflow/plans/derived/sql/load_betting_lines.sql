-- uses: usable_responses
WITH entries AS (
    SELECT (doc->>'$.bettingPartner.partnerId')::BIGINT AS partner_id,
        try_strptime(doc->>'lastUpdatedUTC', '%Y-%m-%dT%H:%M:%SZ') AS quoted_at,
        (game->>'gameId')::BIGINT AS game_id,
        side,
        entry->>'description' AS market,
        coalesce(entry->>'qualifier', '') AS qualifier,
        game->>('$.' || side || 'Team.abbrev') AS team,
        try_strptime(game->>'startTimeUTC', '%Y-%m-%dT%H:%M:%SZ') AS starts_at,
        (entry->>'value')::DOUBLE AS price,
        CASE WHEN qualifier SIMILAR TO '[OU]?[+-]?[0-9]+(\.[0-9]+)?'
            THEN ltrim(qualifier, 'OU')::DOUBLE END AS line_value,
        [fetch_order, game_place, place] AS listing_order
    FROM usable_responses,
        unnest(doc->'$.games[*]') WITH ORDINALITY AS listed(game, game_place),
        unnest(['home', 'away']) AS sides(side),
        unnest(game->('$.' || side || 'Team')->'$.odds[*]') WITH ORDINALITY AS odds(entry, place)
    WHERE source_table = 'raw_daily' AND feed = 'odds'
)
SELECT * EXCLUDE (listing_order) FROM entries
WHERE partner_id IS NOT NULL AND quoted_at IS NOT NULL
    AND game_id IS NOT NULL AND market IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY partner_id, quoted_at, game_id, side, market, qualifier
    ORDER BY listing_order DESC) = 1

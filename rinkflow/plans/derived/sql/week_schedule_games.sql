-- uses: usable_responses
SELECT response_id, (day_place - 1)::INT AS day_index, (place - 1)::INT AS game_index,
    league_id, request_date,
    listed_day->>'date' AS listed_date,
    (game->>'id')::BIGINT AS game_id,
    game->>'gameState' AS game_state,
    game->>'$.homeTeam.abbrev' AS home_team,
    game->>'$.awayTeam.abbrev' AS away_team
FROM usable_responses,
    unnest(doc->'$.gameWeek[*]') WITH ORDINALITY AS week(listed_day, day_place),
    unnest(listed_day->'$.games[*]') WITH ORDINALITY AS listed(game, place)
WHERE source_table = 'raw_daily' AND feed = 'week_schedule'

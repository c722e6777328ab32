-- The first loadable listing of each game in each run, of club schedules and of daily scores.
-- uses: usable_responses
WITH listings AS (
    SELECT source_table, fetched_at, season AS requested_season, fetch_order, place, game,
        (game->>'id')::BIGINT AS game_id,
        coalesce(season, nullif(try_cast(game->>'season' AS INT), 0)) AS game_season,
        coalesce((game->>'gameState') IN ('OFF', 'FINAL'), false) AS completed,
        coalesce(game->>'$.gameOutcome.lastPeriodType', '') AS last_period,
        try_strptime(
            regexp_replace(game->>'startTimeUTC', '^(.{10}T[0-9:]+)([.Z+-].*)?$', '\1'),
            ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M', '%Y-%m-%dT%H', '%Y-%m-%d']) AS written_start,
        IF(json_exists(game, '$.easternUTCOffset'), game->>'easternUTCOffset', '-05:00')
            .string_split(':') AS offset_parts
    FROM usable_responses, unnest(doc->'$.games[*]') WITH ORDINALITY AS listed(game, place)
    WHERE source_table = 'raw_schedules' OR (source_table = 'raw_daily' AND feed = 'daily_scores')
)
SELECT source_table, requested_season, fetched_at, game_id, game_season AS season,
    game->>'gameDate' AS game_date,
    strftime(
        written_start
        + to_hours(try_cast(offset_parts[1] AS INT))
        + to_minutes(try_cast(coalesce(offset_parts[2], '0') AS INT)),
        '%H:%M:%S') AS start_time,
    game->>'$.venue.default' AS venue,
    game->>'$.homeTeam.abbrev' AS home_team,
    IF(completed, game->>'$.homeTeam.score', NULL)::BIGINT AS home_score,
    game->>'$.awayTeam.abbrev' AS away_team,
    IF(completed, game->>'$.awayTeam.score', NULL)::BIGINT AS away_score,
    IF(completed, last_period NOT IN ('', 'REG'), NULL) AS overtime,
    IF(completed, last_period = 'SO', NULL) AS shootout,
    completed
FROM listings
WHERE (game->>'gameType') = '2' AND game_id != 0 AND game_season IS NOT NULL
    AND game_date != '' AND home_team != '' AND away_team != ''
QUALIFY row_number() OVER (
    PARTITION BY source_table, fetched_at, requested_season, game_id
    ORDER BY fetch_order, place) = 1

-- Every entry of every usable shift chart.
-- uses: usable_responses
WITH listings AS (
    SELECT response_id, game_id AS requested_game_id,
        generate_subscripts(doc->'$.data[*]', 1) AS place, unnest(doc->'$.data[*]') AS shift
    FROM usable_responses
    WHERE source_table = 'raw_shifts'
)
SELECT response_id, (place - 1)::INT AS element_index, requested_game_id,
    (shift->>'id')::BIGINT AS shift_id,
    (shift->>'gameId')::BIGINT AS game_id,
    (shift->>'playerId')::BIGINT AS player_id,
    (shift->>'period')::BIGINT AS period_number,
    (shift->>'shiftNumber')::BIGINT AS shift_number,
    shift->>'startTime' AS start_time,
    shift->>'endTime' AS end_time,
    shift->>'duration' AS duration,
    (shift->>'teamId')::BIGINT AS team_id,
    shift->>'teamAbbrev' AS team_abbrev,
    (shift->>'typeCode')::BIGINT AS type_code,
    (shift->>'detailCode')::BIGINT AS detail_code,
    (shift->>'eventNumber')::BIGINT AS event_number
FROM listings

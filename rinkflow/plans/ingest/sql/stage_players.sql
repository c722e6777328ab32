-- uses: usable_responses
SELECT fetched_at,
    (player->>'id')::BIGINT AS player_id,
    player->>'$.firstName.default' AS first_name,
    player->>'$.lastName.default' AS last_name,
    player->>'positionCode' AS position_code,
    team,
    player->>'birthDate' AS birth_date,
    (player->>'sweaterNumber')::BIGINT AS jersey_number,
    player->>'shootsCatches' AS shoots
FROM (SELECT * EXCLUDE (player_id) FROM usable_responses WHERE source_table = 'raw_rosters'),
    unnest((doc->'$.forwards[*]') || (doc->'$.defensemen[*]') || (doc->'$.goalies[*]'))
        WITH ORDINALITY AS listed(player, place)
WHERE player_id != 0 AND first_name != '' AND last_name != '' AND position_code != ''
QUALIFY row_number() OVER (PARTITION BY fetched_at, player_id ORDER BY fetch_order, place) = 1

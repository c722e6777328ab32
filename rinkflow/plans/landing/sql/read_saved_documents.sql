SELECT response_id, roster_group, (place - 1)::INT AS group_index,
    (player->>'id')::BIGINT AS player_id,
    player->>'$.lastName.default' AS last_name,
    (player->>'heightInCentimeters')::BIGINT AS height_cm,
    (player->>'weightInKilograms')::BIGINT AS weight_kg,
    player->>'$.birthCity.default' AS birth_city,
    player->>'birthCountry' AS birth_country
FROM (SELECT DISTINCT response_id, try_cast(body AS JSON) AS doc FROM raw_rosters),
    unnest(['forwards', 'defensemen', 'goalies']) AS roster(roster_group),
    unnest(doc->('$.' || roster_group)->'$[*]') WITH ORDINALITY AS listed(player, place)

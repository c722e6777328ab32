-- uses: usable_responses
WITH latest AS (
    SELECT (game->>'id')::BIGINT AS id, arg_max(game, (fetch_order, place)) AS game
    FROM usable_responses, unnest(doc->'$.games[*]') WITH ORDINALITY AS listed(game, place)
    WHERE source_table = 'raw_daily' AND feed = 'daily_scores'
    GROUP BY 1
)
SELECT id AS game_id, (place - 1)::INT AS goal_index,
    (goal->>'$.periodDescriptor.number')::BIGINT AS period_number,
    goal->>'$.periodDescriptor.periodType' AS period_type,
    goal->>'timeInPeriod' AS time_in_period,
    (goal->>'playerId')::BIGINT AS scorer_id,
    goal->>'teamAbbrev' AS team,
    (goal->>'$.assists[0].playerId')::BIGINT AS assist1_id,
    (goal->>'$.assists[1].playerId')::BIGINT AS assist2_id,
    goal->>'strength' AS strength,
    goal->>'goalModifier' AS goal_modifier,
    (goal->>'awayScore')::BIGINT AS away_score,
    (goal->>'homeScore')::BIGINT AS home_score
FROM latest, unnest(game->'$.goals[*]') WITH ORDINALITY AS listed(goal, place)
WHERE id != 0

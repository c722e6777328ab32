-- uses: usable_responses
WITH responses AS (
    SELECT response_id, game_id, doc->>'$.homeTeam.id' AS home_id, doc->'$.plays[*]' AS listed
    FROM usable_responses
    WHERE source_table = 'raw_plays' AND home_id IS NOT NULL
),
listings AS (
    SELECT response_id, game_id, generate_subscripts(listed, 1) AS place, unnest(listed) AS play,
        play->'details' AS details, (details->>'eventOwnerTeamId') = home_id AS owner_is_home
    FROM responses
)
SELECT response_id, (place - 1)::INT AS play_index, game_id,
    (play->>'eventId')::BIGINT AS event_id,
    (play->>'sortOrder')::BIGINT AS sort_order,
    (play->>'$.periodDescriptor.number')::BIGINT AS period_number,
    play->>'$.periodDescriptor.periodType' AS period_type,
    play->>'timeInPeriod' AS time_in_period,
    play->>'timeRemaining' AS time_remaining,
    play->>'typeDescKey' AS event_type,
    (play->>'typeCode')::BIGINT AS type_code,
    play->>'situationCode' AS situation_code,
    CASE WHEN regexp_full_match(situation_code, '(?s).[0-9][0-9].') AND owner_is_home IS NOT NULL THEN
        CASE
            WHEN situation_code[3] = situation_code[2] THEN 'EV'
            WHEN owner_is_home = (situation_code[3] > situation_code[2]) THEN 'PP'
            ELSE 'SH'
        END
    END AS strength,
    play->>'homeTeamDefendingSide' AS home_team_defending_side,
    (details->>'xCoord')::BIGINT AS x_coord,
    (details->>'yCoord')::BIGINT AS y_coord,
    details->>'zoneCode' AS zone_code,
    (details->>'eventOwnerTeamId')::BIGINT AS event_owner_team_id,
    CASE WHEN event_type IN ('shot-on-goal', 'goal', 'missed-shot') AND zone_code = 'O' THEN
        CASE (home_team_defending_side = 'left') = owner_is_home
            WHEN true THEN round(sqrt((x_coord - 89.0) ** 2 + y_coord ** 2))::BIGINT
            WHEN false THEN round(sqrt((x_coord + 89.0) ** 2 + y_coord ** 2))::BIGINT
        END
    END AS distance,
    (details->>'winningPlayerId')::BIGINT AS winning_player_id,
    (details->>'losingPlayerId')::BIGINT AS losing_player_id,
    (details->>'hittingPlayerId')::BIGINT AS hitting_player_id,
    (details->>'hitteePlayerId')::BIGINT AS hittee_player_id,
    (details->>'shootingPlayerId')::BIGINT AS shooting_player_id,
    details->>'shotType' AS shot_type,
    (details->>'goalieInNetId')::BIGINT AS goalie_in_net_id,
    (details->>'awaySOG')::BIGINT AS away_sog,
    (details->>'homeSOG')::BIGINT AS home_sog,
    (details->>'scoringPlayerId')::BIGINT AS scoring_player_id,
    (details->>'scoringPlayerTotal')::BIGINT AS scoring_player_total,
    (details->>'assist1PlayerId')::BIGINT AS assist1_player_id,
    (details->>'assist1PlayerTotal')::BIGINT AS assist1_player_total,
    (details->>'assist2PlayerId')::BIGINT AS assist2_player_id,
    (details->>'assist2PlayerTotal')::BIGINT AS assist2_player_total,
    (details->>'awayScore')::BIGINT AS away_score,
    (details->>'homeScore')::BIGINT AS home_score,
    (details->>'blockingPlayerId')::BIGINT AS blocking_player_id,
    IF(event_type = 'blocked-shot', details->>'reason', NULL) AS block_reason,
    (details->>'playerId')::BIGINT AS player_id,
    IF(event_type = 'stoppage', details->>'reason', NULL) AS stoppage_reason,
    IF(event_type = 'stoppage', details->>'secondaryReason', NULL) AS stoppage_secondary_reason,
    IF(event_type = 'missed-shot', details->>'reason', NULL) AS miss_reason
FROM listings

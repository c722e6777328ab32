-- uses: boxscore_lines
SELECT game_id, player_id, side,
    (doc->>('$.' || side || 'Team.id'))::BIGINT AS team_id,
    doc->>'gameState' AS game_state,
    line->>'$.name.default' AS player_name,
    line->>'position' AS position_code,
    (line->>'goals')::BIGINT AS goals,
    (line->>'assists')::BIGINT AS assists,
    (line->>'points')::BIGINT AS points,
    (line->>'plusMinus')::BIGINT AS plus_minus,
    (line->>'pim')::BIGINT AS pim,
    (line->>'hits')::BIGINT AS hits,
    (line->>'powerPlayGoals')::BIGINT AS power_play_goals,
    (line->>'sog')::BIGINT AS sog,
    (line->>'faceoffWinningPctg')::DOUBLE AS faceoff_winning_pctg,
    CASE WHEN (line->>'toi') SIMILAR TO '[0-9]{1,3}:[0-5][0-9]'
        THEN (line->>'toi')[:-4]::BIGINT * 60 + (line->>'toi')[-2:]::BIGINT END AS toi_seconds,
    (line->>'blockedShots')::BIGINT AS blocked_shots,
    (line->>'shifts')::BIGINT AS shift_count,
    (line->>'giveaways')::BIGINT AS giveaways,
    (line->>'takeaways')::BIGINT AS takeaways
FROM boxscore_lines
WHERE NOT is_goalie

-- uses: latest_boxscores
WITH joined AS (
    SELECT *, (doc->>'gameState') IN ('OFF', 'FINAL') AS is_final,
        coalesce(doc->>'$.gameOutcome.lastPeriodType', '') AS last_period
    FROM games LEFT JOIN latest_boxscores USING (game_id)
)
SELECT game_id, season, doc IS NOT NULL AS has_boxscore,
    (doc->>'$.homeTeam.id')::BIGINT AS home_team_id,
    (doc->>'$.awayTeam.id')::BIGINT AS away_team_id,
    doc->>'$.homeTeam.commonName.default' AS home_name,
    doc->>'$.awayTeam.commonName.default' AS away_name,
    IF(is_final, (doc->>'$.homeTeam.score')::BIGINT, home_score) AS home_score,
    IF(is_final, (doc->>'$.awayTeam.score')::BIGINT, away_score) AS away_score,
    IF(is_final, (doc->>'$.homeTeam.sog')::BIGINT, NULL) AS home_sog,
    IF(is_final, (doc->>'$.awayTeam.sog')::BIGINT, NULL) AS away_sog,
    IF(is_final, last_period NOT IN ('', 'REG'), overtime) AS overtime,
    IF(is_final, last_period = 'SO', shootout) AS shootout,
    IF(is_final, true, completed) AS completed
FROM joined

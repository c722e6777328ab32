-- uses: usable_responses
SELECT team,
    coalesce(
        nullif((doc->>'$.forwards[0].id')::BIGINT, 0),
        nullif((doc->>'$.defensemen[0].id')::BIGINT, 0)) AS skater_id,
    nullif((doc->>'$.goalies[0].id')::BIGINT, 0) AS goalie_id
FROM usable_responses
WHERE source_table = 'raw_rosters'
QUALIFY fetch_order = max(fetch_order) OVER (PARTITION BY team)

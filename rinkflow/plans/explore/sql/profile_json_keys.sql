-- uses: top_level_members, all_responses
SELECT feed, json_key,
    CASE WHEN type LIKE '%BIGINT' THEN 'integer' WHEN type = 'DOUBLE' THEN 'float'
        WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
    count(*) AS documents
FROM (
    SELECT feed, json_key, type FROM top_level_members
    UNION ALL SELECT feed, '(root)', json_type(body) FROM all_responses WHERE failure = 'not_object'
)
GROUP BY ALL

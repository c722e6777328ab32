-- uses: usable_responses
WITH RECURSIVE nodes AS (
    SELECT feed, fetch_order, fetched_at, member.key AS json_path, member.value, member.type
    FROM usable_responses, json_each(doc) AS member
    UNION ALL
    SELECT feed, fetch_order, fetched_at,
        json_path || IF(nodes.type = 'ARRAY', '[]', '.' || member.key), member.value, member.type
    FROM nodes, json_each(nodes.value) AS member
    WHERE nodes.type IN ('OBJECT', 'ARRAY')
)
SELECT feed, json_path,
    CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        ELSE 'number' END AS json_type,
    count(*) AS occurrences, count(DISTINCT fetch_order) AS documents,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM nodes
WHERE type NOT IN ('OBJECT', 'ARRAY')
GROUP BY ALL

-- uses: top_level_members
WITH containers AS (
    SELECT *, json_keys(IF(type = 'ARRAY', value->0, value)) AS keys,
        IF(type = 'ARRAY', json_array_length(value), NULL)::BIGINT AS elements
    FROM top_level_members
    WHERE type IN ('OBJECT', 'ARRAY')
)
SELECT feed, json_key, lower(type) AS json_type,
    coalesce(array_to_string(keys[1:8], ','), '') AS first_keys,
    count(*) AS documents, min(elements) AS min_length, max(elements) AS max_length,
    sum(elements)::BIGINT AS total_length
FROM containers
GROUP BY ALL

-- uses: all_responses
SELECT source_table,
    replace(regexp_replace(lower(request_label), '[ /]', '_', 'g'), ':', '') || '.json'
        AS archive_name,
    feed, response_id, fetched_at,
    count(*) OVER (PARTITION BY source_table, archive_name) AS versions,
    sha256(body) AS body_sha256
FROM all_responses
WHERE failure IS NULL OR failure = 'not_object'
QUALIFY row_number() OVER (PARTITION BY source_table, archive_name
    ORDER BY fetched_at DESC, request_rank DESC, response_id DESC) = 1

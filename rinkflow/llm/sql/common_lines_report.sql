WITH listed AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM listed
), plain AS (
    SELECT *, translate(
        trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_line
    FROM lines
), common AS (
    SELECT plain_line, max(doc_id) AS keeper
    FROM plain
    WHERE length(plain_line) >= 40
    GROUP BY plain_line
    HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id != keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position)
        FILTER (doc_id = coalesce(keeper, doc_id)), '')) AS kept_sha256
FROM plain LEFT JOIN common USING (plain_line)
GROUP BY doc_id

-- What is left of each document without the strings of 100 bytes that also start earlier.
WITH spelled AS (
    SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes
    FROM documents
), places AS (
    SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM spelled
), strings AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING) AS run
    FROM places
), judged AS (
    SELECT doc_id, place, byte,
        len(run) = 200 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
            AS repeats
    FROM strings
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS gone
    FROM judged
), spanned AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT
    doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (gone) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
        AS kept_sha256
FROM documents LEFT JOIN spanned USING (doc_id)
GROUP BY doc_id

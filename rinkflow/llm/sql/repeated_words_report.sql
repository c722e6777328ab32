-- What is left of each document without the runs of 50 words that an earlier document holds.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, unnest([
        IF(i + 49 <= len(words), array_to_string(words[i:i + 49], ' '), NULL)
        FOR i IN generate_series(1, len(words))
    ]) AS run
    FROM worded
), judged AS (
    SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats
    FROM places
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
)
SELECT
    doc_id,
    count(place) AS n_words,
    count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id

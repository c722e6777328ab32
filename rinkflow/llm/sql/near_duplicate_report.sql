-- Classes of documents whose sets of four-word shingles share at least 80% of their union.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 3], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
    ]) AS shingles
    FROM worded
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON source = reached
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets
JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)

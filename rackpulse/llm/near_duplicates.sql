WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 1], ' ') AS shingle
    FROM worded, unnest(range(1, greatest(len(words), 2))) AS places(place)
    WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.size >= 80 * (a.size + b.size - shared.size)),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON member = one)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(member) AS component_id,
    doc_id = min(member) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id

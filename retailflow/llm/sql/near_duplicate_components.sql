WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, if(len(words) < 2, words, list_distinct(list_transform(
        list_zip(words[:-2], words[2:]), lambda pair: pair[1] || ' ' || pair[2]))) AS shingles
    FROM worded
), holders AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM holders one JOIN holders other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, target FROM reachable JOIN links ON reached = source
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM sets JOIN reachable USING (doc_id)
GROUP BY doc_id

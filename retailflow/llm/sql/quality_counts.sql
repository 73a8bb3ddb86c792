-- The counts of each text, and the verdict that follows from them alone.
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
), repeated AS (
    SELECT doc_id, unnest(range(place, place + 5)) AS covered
    FROM (
        SELECT * FROM windows WHERE len(five) = 5
        QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1)
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words,
    len(words) < 10 OR 100 * n_repeat_words > 20 * len(words) AS base_failed
FROM worded
LEFT JOIN (SELECT doc_id, count(DISTINCT covered) AS places FROM repeated GROUP BY 1) USING (doc_id)

WITH files AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, position - 1 AS start,
           CASE WHEN word = 'mit' AND lead(word) OVER later = 'license' THEN 'mit'
                WHEN word = 'apache' AND lead(word) OVER later = 'license' THEN 'apache'
                WHEN word = 'general' AND lead(word) OVER later = 'public'
                     AND lead(word, 2) OVER later = 'license' THEN 'gpl' END AS label
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM files)
    WINDOW later AS (PARTITION BY doc_id ORDER BY position)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
       min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM files LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words

WITH texts AS (
    SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
), pieces AS (
    SELECT doc_id, first, digits[2 * first + 1:2 * (first + 149)] AS piece
    FROM (SELECT *, unnest(range(0, n_bytes, 100)) AS first FROM texts)
), repeats AS (
    SELECT doc_id, first + shift AS start
    FROM (SELECT *, unnest(range(strlen(piece) // 2 - 49)) AS shift FROM pieces)
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY piece[2 * shift + 1:2 * shift + 100])
), steps AS (
    SELECT doc_id, coalesce(start - lag(start) OVER (PARTITION BY doc_id ORDER BY start), 51) AS step
    FROM repeats
)
SELECT doc_id, n_bytes, coalesce(sum(if(step > 50, 50, step)), 0)::BIGINT AS n_removed,
       count(*) FILTER (step > 50) AS n_spans
FROM texts LEFT JOIN steps USING (doc_id)
GROUP BY doc_id, n_bytes

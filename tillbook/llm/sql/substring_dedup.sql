-- All columns but longest_repeat.
WITH words AS (
    SELECT doc_id, unnest(split) AS word, generate_subscripts(split, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS split FROM documents)
), windows AS (
    SELECT *, count(*) OVER ahead = 20 AS whole, string_agg(word, ' ') OVER ahead AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, whole AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS later
    FROM windows
), marked AS (
    SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id

WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT *, if(place + 34 <= n_words, md5(string_agg(word, ' ') OVER ahead), NULL) AS window_digest
    FROM places WINDOW ahead AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), starts AS (
    SELECT *, count(window_digest) OVER (PARTITION BY window_digest) > 1 AS starts_repeat FROM windows
), judged AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY row ORDER BY place ROWS 34 PRECEDING) AS removed FROM starts
), totals AS (
    SELECT row, count(*) FILTER (removed) AS n_removed, string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM judged GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN totals USING (row)

-- The places where the words of a licence's name stand in a row.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM split
), labelled AS (
    SELECT doc_id, start, CASE
        WHEN word = 'gnu' AND lead(word, 1) OVER text = 'general'
            AND lead(word, 2) OVER text = 'public' AND lead(word, 3) OVER text = 'license' THEN 'gpl'
        WHEN word = 'apache' AND lead(word) OVER text = 'license' THEN 'apache'
        WHEN word = 'cc' AND lead(word) OVER text = 'by' THEN 'cc-by'
        WHEN word = 'mit' AND lead(word) OVER text = 'license' THEN 'mit'
    END AS label
    FROM numbered
    WINDOW text AS (PARTITION BY doc_id ORDER BY start)
)
SELECT
    split.doc_id,
    any_value(len(words)) AS n_words,
    count(label) AS n_base,
    min(start) AS first_word,
    max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM labelled WHERE label IS NOT NULL) USING (doc_id)
GROUP BY split.doc_id

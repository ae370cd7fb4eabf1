-- All pairs of documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\s\x0B\p{Z}]+') AS words FROM documents
), starts AS (
    SELECT doc_id, words, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS start
    FROM split WHERE len(words) > 0
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle FROM starts)
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM shingles AS one
    JOIN shingles AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS partner FROM documents
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON reached.partner = links.doc_id
)
SELECT
    doc_id,
    min(partner) AS class_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id

-- Each direction's candidates against its size limit.
-- uses: classify_items
SELECT direction, count(qid) AS candidates, size_limit::BIGINT AS size_limit,
       count(qid) <= size_limit AS is_open,
       CASE WHEN count(qid) <= size_limit THEN count(qid) ELSE 0 END AS released
FROM (VALUES ('add', 1000), ('lift', 100)) AS limits (direction, size_limit)
LEFT JOIN classify_items ON action = direction
GROUP BY direction, limits.size_limit

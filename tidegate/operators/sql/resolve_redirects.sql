-- Each redirect's end, found by walking backwards from the real items and from the dead ends.
WITH RECURSIVE ends AS (
    SELECT redirect.qid, target.qid AS final_qid, 1 AS hops
    FROM item_pages AS redirect LEFT JOIN item_pages AS target ON redirect.redirect_to = target.qid
    WHERE redirect.is_redirect AND NOT coalesce(target.is_redirect, false)
    UNION ALL
    SELECT item_pages.qid, final_qid, hops + 1
    FROM item_pages JOIN ends ON redirect_to = ends.qid
    WHERE is_redirect
)
SELECT qid,
       CASE WHEN hops IS NULL THEN 'cycle' WHEN final_qid IS NULL THEN 'broken'
           ELSE 'resolved' END AS status,
       final_qid, CASE WHEN final_qid IS NOT NULL THEN hops END AS hops
FROM item_pages LEFT JOIN ends USING (qid)
WHERE is_redirect

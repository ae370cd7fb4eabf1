-- Each site's items, and how many of the qualifying ones are unprotected.
-- uses: scan_subscribers_json, subscriber_counts, classify_items
SELECT site, count(*) AS item_count, count(*) FILTER (usage_count >= 500) AS qualifying_items,
       count(*) FILTER (action = 'add') AS exposed_items,
       exposed_items / nullif(qualifying_items, 0) AS exposed_share,
       first(qid ORDER BY usage_count DESC, qid) FILTER (action = 'add') AS top_exposed_qid
FROM (
    SELECT DISTINCT qid, site
    FROM scan_subscribers_json JOIN subscriber_counts USING (qid, response_id)
    WHERE site IS NOT NULL
) LEFT JOIN classify_items USING (qid)
GROUP BY site

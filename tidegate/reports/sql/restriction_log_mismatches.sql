-- The pages whose restrictions and last event disagree.
-- uses: protection_events
SELECT page_id, qid,
       CASE WHEN restricted AND qid IS NULL THEN 'no_item'
            WHEN restricted AND log_id IS NULL THEN 'unlogged'
            WHEN restricted AND log_action = 'unprotect' THEN 'logged_unprotected'
            WHEN restricted IS NULL AND log_action <> 'unprotect' THEN 'lapsed' END AS problem,
       log_id AS last_log_id
FROM item_pages
FULL JOIN (SELECT DISTINCT pr_page AS page_id, true AS restricted FROM page_restrictions)
    USING (page_id)
LEFT JOIN (
    SELECT page_id, log_id, log_action FROM protection_events
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY log_ts DESC, log_id DESC) = 1
) USING (page_id)
WHERE problem IS NOT NULL

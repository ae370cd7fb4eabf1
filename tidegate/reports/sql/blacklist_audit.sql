-- The status of every blacklisted id.
-- uses: scan_blacklist_json, current_usage, latest_protection
SELECT qid, entries, usage_count,
       CASE WHEN page_id IS NULL THEN 'no_item'
            WHEN username = 'policy_bot' THEN 'protected_by_bot'
            WHEN managed IS NOT NULL THEN 'protected_by_person'
            WHEN usage_count >= 500 THEN 'blocking' ELSE 'idle' END AS status
FROM (SELECT qid, count(*) AS entries FROM scan_blacklist_json GROUP BY qid)
LEFT JOIN current_usage USING (qid)
LEFT JOIN latest_protection USING (qid)
LEFT JOIN item_pages USING (qid)

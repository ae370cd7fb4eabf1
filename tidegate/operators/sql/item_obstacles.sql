-- For every id that is listed, delivered or protected: what, usage aside, stops an add and a lift.
-- uses: lookup_item_state, latest_protection, verify_legacy, scan_blacklist_json
SELECT qid,
       CASE WHEN qid IN (SELECT qid FROM scan_blacklist_json) THEN 'blacklisted'
            WHEN is_redirect IS NULL THEN 'itemnotexists'
            WHEN is_redirect THEN 'itemisredirect'
            WHEN NOT is_unprotected THEN 'itemhassomeprotection'
            WHEN qid IN (SELECT qid FROM apply_failures) THEN 'savefailed'
            ELSE 'successful' END AS on_add,
       CASE WHEN NOT coalesce(username = 'policy_bot' OR verified, false) THEN 'notwhitelisted'
            WHEN is_redirect IS NULL THEN 'itemnotexists'
            WHEN NOT is_semiprotected THEN 'itemisnotsemiprotected'
            WHEN qid IN (SELECT qid FROM apply_failures) THEN 'savefailed'
            ELSE 'successful' END AS on_lift
FROM (
    SELECT qid FROM usage_snapshots
    UNION SELECT split_part(line_text, chr(9), 1) FROM usage_lines
    UNION SELECT qid FROM latest_protection
)
LEFT JOIN lookup_item_state USING (qid)
LEFT JOIN latest_protection USING (qid)
LEFT JOIN verify_legacy USING (qid)

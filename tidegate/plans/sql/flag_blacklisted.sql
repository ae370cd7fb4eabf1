-- Whether the blacklist names each add candidate.
-- uses: to_add, scan_blacklist_json
SELECT *, qid IN (SELECT qid FROM scan_blacklist_json) AS blacklisted FROM to_add

-- Every candidate's outcome, with its page and the account behind its protection.
-- uses: reconcile_ungated, latest_protection
SELECT direction, qid, usage_count, username, page_id, outcome
FROM reconcile_ungated LEFT JOIN latest_protection USING (qid) LEFT JOIN item_pages USING (qid)

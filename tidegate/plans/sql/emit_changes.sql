-- One command per successful decision.
-- uses: reconcile_ungated
SELECT qid, 20260703220000 AS run_ts, direction, page_id, 'edit' AS kind, level, expiry,
       expected_state, reason
FROM reconcile_ungated
JOIN item_pages USING (qid)
JOIN (VALUES
    ('add', 'autoconfirmed', 'infinity', 'unprotected',
     'Many pages depend on this item, so edits are limited to established accounts'),
    ('lift', 'all', NULL, 'semiprotected',
     'Few pages still depend on this item, so anyone may edit it again')
) AS commands (direction, level, expiry, expected_state, reason) USING (direction)
WHERE outcome = 'successful'

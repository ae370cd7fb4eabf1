-- The protect and modify events by known actors on indefinitely semi-protected pages.
-- uses: protection_events
SELECT log_id, page_id, qid, log_ts, username
FROM protection_events JOIN page_restrictions ON page_id = pr_page
WHERE known_actor AND log_action <> 'unprotect'
  AND pr_type = 'edit' AND pr_level = 'autoconfirmed' AND pr_expiry = 'infinity'

-- The protect and modify events on items.
-- uses: protection_events
SELECT log_id, qid, page_id, log_action, log_ts, actor_id
FROM protection_events WHERE log_action <> 'unprotect'

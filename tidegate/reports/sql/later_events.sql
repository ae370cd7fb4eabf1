-- The protect, modify and unprotect events on items in the next delivery of the log.
SELECT log_id, decode(log_title) AS qid, log_page, log_action, log_actor,
       decode(log_timestamp)::BIGINT AS log_ts,
       coalesce(decode(actor_name) = 'policy_bot', false) AS by_bot
FROM (
    SELECT * REPLACE (CASE WHEN log_namespace = 0 THEN log_title END AS log_title) FROM later_log
) LEFT JOIN actors ON log_actor = actor_id
WHERE log_namespace = 0 AND log_type = 'protect'
    AND log_action IN ('protect', 'modify', 'unprotect')

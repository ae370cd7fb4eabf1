-- The decoded protect, modify and unprotect events on items.
SELECT log_id, decode(log_title) AS qid, log_page AS page_id, log_action,
       decode(log_timestamp)::BIGINT AS log_ts,
       strptime(decode(log_timestamp), '%Y%m%d%H%M%S') AS event_time,
       log_actor AS actor_id, actors.actor_id IS NOT NULL AS known_actor,
       decode(actor_name) AS username,
       coalesce(decode(actor_name) = 'policy_bot', false) AS by_bot
FROM (
    SELECT * REPLACE (CASE WHEN log_namespace = 0 THEN log_title END AS log_title) FROM audit_log
) LEFT JOIN actors ON log_actor = actors.actor_id
WHERE log_namespace = 0 AND log_type = 'protect'
    AND log_action IN ('protect', 'modify', 'unprotect')

-- The events of the log and its next delivery that can still decide a run.
WITH whole_log AS (
    SELECT * FROM audit_log
    UNION ALL
    SELECT * FROM later_log WHERE log_id NOT IN (SELECT log_id FROM audit_log)
), touches AS (
    SELECT log_id, decode(CASE WHEN log_namespace = 0 THEN log_title END) AS qid,
           log_page AS page_id, log_action, decode(log_timestamp)::BIGINT AS log_ts,
           decode(actor_name) AS username
    FROM whole_log JOIN actors ON log_actor = actor_id
    WHERE log_namespace = 0 AND log_type = 'protect' AND log_action IN ('protect', 'modify')
)
SELECT *,
       page_id IS NOT NULL AND row_number()
           OVER (PARTITION BY qid, page_id ORDER BY log_ts DESC, log_id DESC) = 1 AS newest_on_page,
       log_action = 'protect' AND row_number()
           OVER (PARTITION BY qid, log_action ORDER BY log_ts DESC, log_id DESC) = 1
           AS newest_protect
FROM touches
QUALIFY newest_on_page OR newest_protect

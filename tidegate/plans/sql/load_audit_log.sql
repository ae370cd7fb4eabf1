-- Every log row, decoded.
SELECT log_id, left(decode(log_timestamp), 6)::INTEGER AS log_month,
       decode(log_timestamp)::BIGINT AS log_ts,
       strptime(decode(log_timestamp), '%Y%m%d%H%M%S') AS event_time,
       log_type, log_action, log_namespace, log_page,
       TRY(decode(log_title)) AS title, decode(actor_name) AS username
FROM audit_log LEFT JOIN actors ON log_actor = actor_id

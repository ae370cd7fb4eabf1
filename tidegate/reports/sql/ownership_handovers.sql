-- Consecutive protects and modifies of an item of which exactly one is the job's.
-- uses: protection_events
SELECT log_id, qid, lag(log_id) OVER in_time AS previous_log_id,
       CASE WHEN by_bot THEN 'to_bot' ELSE 'to_person' END AS handover,
       CASE WHEN by_bot THEN lag(actor_id) OVER in_time ELSE actor_id END AS person_id,
       date_diff('second', lag(event_time) OVER in_time, event_time) AS seconds_between
FROM protection_events
WINDOW in_time AS (PARTITION BY qid ORDER BY log_ts, log_id)
QUALIFY log_action <> 'unprotect' AND lag(log_action) OVER in_time <> 'unprotect'
    AND by_bot <> lag(by_bot) OVER in_time

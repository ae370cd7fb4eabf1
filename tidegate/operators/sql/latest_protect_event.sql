-- Each item's newest protect event by a known actor.
-- uses: protection_events
SELECT qid, log_ts, log_id, username
FROM protection_events
WHERE known_actor AND log_action = 'protect'
QUALIFY row_number() OVER (PARTITION BY qid ORDER BY log_ts DESC, log_id DESC) = 1

-- Each protected item's newest event, and whether the job manages the item.
-- uses: restriction_history
SELECT qid, log_id, log_ts, username,
       coalesce(username = 'policy_bot' OR qid IN (SELECT qid FROM legacy_protections), false)
           AS managed
FROM restriction_history
QUALIFY row_number() OVER (PARTITION BY qid ORDER BY log_ts DESC, log_id DESC) = 1

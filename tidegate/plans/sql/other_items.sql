-- The protected items that the job does not manage.
-- uses: latest_protection
SELECT qid, log_ts, username FROM latest_protection WHERE NOT managed

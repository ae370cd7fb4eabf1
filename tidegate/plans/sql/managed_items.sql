-- The protected items that the job manages.
-- uses: latest_protection
SELECT qid, log_ts, username FROM latest_protection WHERE managed

-- What would stop a lift for each protected item.
-- uses: current_usage, item_obstacles, latest_protection
SELECT qid, username, usage_count,
       CASE WHEN usage_count >= 500 THEN 'overlimit' ELSE on_lift END AS outcome
FROM latest_protection JOIN item_obstacles USING (qid) LEFT JOIN current_usage USING (qid)

-- What would stop an add for each listed item, with a minimum of two subscribers.
-- uses: current_usage, item_obstacles, subscriber_counts
SELECT qid, usage_count,
       CASE WHEN usage_count < 500 THEN 'belowlimit'
            WHEN on_add <> 'blacklisted' AND coalesce(subscribers, 0) < 2
                THEN 'belowsubscribedprojects'
            ELSE on_add END AS outcome
FROM current_usage JOIN item_obstacles USING (qid) LEFT JOIN subscriber_counts USING (qid)

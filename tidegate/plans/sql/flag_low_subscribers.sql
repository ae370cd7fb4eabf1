-- Whether each add candidate has fewer than two subscribers.
-- uses: to_add, subscriber_counts
SELECT qid, usage_count, coalesce(subscribers, 0) AS subscribers,
       coalesce(subscribers, 0) < 2 AS few_subscribers
FROM to_add LEFT JOIN subscriber_counts USING (qid)

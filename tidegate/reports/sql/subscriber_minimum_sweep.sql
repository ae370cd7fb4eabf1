-- The qualifying items that each subscriber minimum excludes.
-- uses: classify_items, subscriber_counts
SELECT min_subscribers, count(qid) AS excluded_items,
       coalesce(sum(usage_count), 0)::BIGINT AS excluded_usage,
       count(*) FILTER (state = 'unprotected') AS excluded_candidates
FROM (SELECT unnest([0, 1, 2, 3, 5, 10, 20, 50]) AS min_subscribers)
LEFT JOIN (
    SELECT * FROM classify_items LEFT JOIN subscriber_counts USING (qid) WHERE usage_count >= 500
) ON coalesce(subscribers, 0) < min_subscribers
GROUP BY min_subscribers

-- The qualifying items whose restrictions all end within 90 days of the run.
-- uses: current_usage
SELECT qid, usage_count, max(ends_at) AS free_from, max(ends_at) <= 20260703220000 AS overdue
FROM current_usage
JOIN item_pages USING (qid)
JOIN (
    SELECT pr_page, CASE WHEN regexp_full_match(pr_expiry, '[0-9]{14}')
        THEN pr_expiry::BIGINT END AS ends_at
    FROM page_restrictions
) ON page_id = pr_page
WHERE usage_count >= 500
GROUP BY qid, usage_count
HAVING count(*) = count(*) FILTER (ends_at <= 20261001220000)

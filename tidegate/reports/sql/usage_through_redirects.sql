-- The usage of the redirects that resolve to each item.
-- uses: resolve_redirects, current_usage, latest_protection
SELECT qid, redirects, coalesce(usage_count, 0) AS own_usage, redirected_usage,
       own_usage < 500 AND own_usage + redirected_usage >= 500 AND managed IS NULL AS overlooked
FROM (
    SELECT final_qid AS qid, count(*) AS redirects,
           coalesce(sum(usage_count), 0)::BIGINT AS redirected_usage
    FROM resolve_redirects LEFT JOIN current_usage USING (qid)
    WHERE status = 'resolved'
    GROUP BY final_qid
)
LEFT JOIN current_usage USING (qid)
LEFT JOIN latest_protection USING (qid)

-- The rows checked and failed per input check.
-- uses: response_lists
SELECT *, failed = 0 AS passed
FROM (
    SELECT 'usage_null_qid', count(*), count(*) - count(qid) FROM usage_snapshots
    UNION ALL
    SELECT 'usage_null_count', count(*), count(*) - count(usage_count) FROM usage_snapshots
    UNION ALL
    SELECT 'usage_repeated_key', count(*),
           count(qid) - count(DISTINCT (snapshot_date, qid)) FILTER (qid IS NOT NULL)
    FROM usage_snapshots
    UNION ALL
    SELECT 'legacy_incomplete', count(*),
           count(*) FILTER (qid IS NULL OR log_id IS NULL OR admin_name IS NULL)
    FROM legacy_protections
    UNION ALL
    SELECT 'legacy_unknown_event', count(*),
           count(log_id) FILTER (log_id NOT IN (SELECT log_id FROM audit_log))
    FROM legacy_protections
    UNION ALL
    SELECT 'log_unknown_actor', count(*), count(*) - count(actor_id)
    FROM audit_log LEFT JOIN actors ON log_actor = actor_id
    UNION ALL
    SELECT 'log_without_page', count(*), count(*) FILTER (log_namespace = 0 AND page_id IS NULL)
    FROM audit_log LEFT JOIN item_pages ON log_page = page_id
    UNION ALL
    SELECT 'restriction_unknown_page', count(*), count(*) - count(page_id)
    FROM page_restrictions LEFT JOIN item_pages ON pr_page = page_id
    UNION ALL
    SELECT 'blacklist_unreadable', count(*), count(*) FILTER (
        CASE WHEN json_valid(payload) THEN json_type(payload) <> 'ARRAY' ELSE true END
    ) FROM blacklist_docs
    UNION ALL
    SELECT 'response_unusable', count(*), count(*) - count(entries) FROM response_lists
) AS checks (check_name, checked, failed)

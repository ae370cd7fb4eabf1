-- The restrictions that differ between the two copies of the table, with the cause of each change.
-- uses: later_events
SELECT pr_page, pr_type,
       CASE WHEN old_level IS NULL THEN 'added' WHEN new_level IS NULL THEN 'removed'
           ELSE 'altered' END AS change,
       old_level, old_expiry, new_level, new_expiry, log_id,
       CASE WHEN by_bot THEN 'bot' WHEN NOT by_bot THEN 'person'
            WHEN new_level IS NULL AND regexp_full_match(old_expiry, '[0-9]{14}')
                AND old_expiry <= '20260710210000' THEN 'expired'
            ELSE 'unexplained' END AS cause
FROM page_restrictions AS earlier (pr_page, pr_type, old_level, old_expiry)
FULL JOIN later_restrictions AS later (pr_page, pr_type, new_level, new_expiry)
    USING (pr_page, pr_type)
LEFT JOIN (
    SELECT log_page, log_id, by_bot FROM later_events WHERE log_ts > 20260703210000
    QUALIFY row_number() OVER (PARTITION BY log_page ORDER BY log_ts DESC, log_id DESC) = 1
) ON log_page = pr_page
WHERE old_level IS DISTINCT FROM new_level OR old_expiry IS DISTINCT FROM new_expiry

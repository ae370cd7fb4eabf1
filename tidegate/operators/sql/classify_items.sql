-- The state and action of every listed or protected item.
-- uses: current_usage, latest_protection
SELECT qid, usage_count,
       CASE WHEN managed THEN 'managed' WHEN NOT managed THEN 'other'
           ELSE 'unprotected' END AS state,
       CASE WHEN managed IS NULL AND usage_count >= 500 THEN 'add'
            WHEN NOT managed AND usage_count >= 500 THEN 'already_set'
            WHEN managed AND username IS NOT NULL AND coalesce(usage_count < 300, true) THEN 'lift'
            WHEN managed AND username IS NOT NULL AND usage_count < 500 THEN 'cooldown'
            ELSE 'none' END AS action
FROM current_usage FULL JOIN latest_protection USING (qid)

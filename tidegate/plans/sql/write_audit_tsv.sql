-- The seven item sets.
-- uses: classify_items, latest_protection
SELECT unnest(['protected', CASE WHEN managed THEN 'managed' ELSE 'other' END]) AS set_name,
       qid, log_ts, username, NULL::BIGINT AS usage_count
FROM latest_protection
UNION ALL
SELECT CASE action WHEN 'add' THEN 'to_add' WHEN 'lift' THEN 'to_lift'
                   WHEN 'cooldown' THEN 'in_cooldown' ELSE action END,
       qid, log_ts, username, CASE WHEN action <> 'already_set' THEN usage_count END
FROM classify_items LEFT JOIN latest_protection USING (qid)
WHERE action <> 'none'

-- The managed items whose usage is low or missing.
-- uses: current_usage, managed_items
SELECT * FROM managed_items LEFT JOIN current_usage USING (qid)
WHERE username IS NOT NULL AND coalesce(usage_count < 300, true)

-- The managed items whose usage lies between the two thresholds.
-- uses: filter_usage_band, managed_items
SELECT * FROM managed_items JOIN filter_usage_band USING (qid) WHERE username IS NOT NULL

-- The qualifying items that are not protected.
-- uses: current_usage, latest_protection
SELECT * FROM current_usage ANTI JOIN latest_protection USING (qid) WHERE usage_count >= 500

-- The items whose usage lies between the two thresholds.
-- uses: current_usage
SELECT * FROM current_usage WHERE usage_count BETWEEN 300 AND 499

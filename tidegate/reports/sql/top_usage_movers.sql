-- The twenty largest rises and falls per list.
-- uses: usage_grid
SELECT snapshot_date, CASE WHEN usage_count > old_usage THEN 'rise' ELSE 'fall' END AS trend,
       row_number() OVER (
           PARTITION BY snapshot_date, trend ORDER BY abs(usage_count - old_usage) DESC, qid
       )::INTEGER AS position,
       qid, old_usage, usage_count AS new_usage
FROM usage_grid
WHERE usage_count <> old_usage
QUALIFY position <= 20

-- The items whose usage band differs from that in the list before.
-- uses: usage_grid
SELECT snapshot_date, qid,
       CASE WHEN old_usage >= 500 THEN 'high' WHEN old_usage >= 300 THEN 'middle'
            WHEN old_usage < 300 THEN 'low' ELSE 'absent' END AS old_band,
       CASE WHEN usage_count >= 500 THEN 'high' WHEN usage_count >= 300 THEN 'middle'
            WHEN usage_count < 300 THEN 'low' ELSE 'absent' END AS new_band,
       old_usage, usage_count AS new_usage
FROM usage_grid
WHERE list_no > 1 AND old_band <> new_band

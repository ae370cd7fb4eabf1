-- The lists since the last one whose usage did not call for the item's action.
-- uses: classify_items, usage_grid, usage_calendar
SELECT qid, action,
       ((SELECT count(*) FROM usage_calendar) - last_break)::INTEGER AS snapshots_waiting,
       snapshot_date AS since_date
FROM (
    SELECT qid, action, coalesce(max(list_no) FILTER (
        action <> CASE WHEN usage_grid.usage_count >= 500 THEN 'add'
                       WHEN usage_grid.usage_count >= 300 THEN 'cooldown' ELSE 'lift' END
    ), 0) AS last_break
    FROM classify_items LEFT JOIN usage_grid USING (qid)
    WHERE action IN ('add', 'lift', 'cooldown')
    GROUP BY qid, action
) LEFT JOIN usage_calendar ON list_no = last_break + 1

-- Every candidate's position and outcome, without size limits.
-- uses: classify_items, item_obstacles
SELECT action AS direction, qid,
       row_number()
           OVER (PARTITION BY action ORDER BY usage_count DESC NULLS LAST, qid) AS position,
       usage_count, CASE action WHEN 'add' THEN on_add ELSE on_lift END AS outcome
FROM classify_items JOIN item_obstacles USING (qid)
WHERE action IN ('add', 'lift')

-- The adds, lifts and cooldown items, each numbered from the most used.
-- uses: classify_items
SELECT action, qid, usage_count,
       row_number() OVER (PARTITION BY action ORDER BY usage_count DESC NULLS LAST, qid) AS position
FROM classify_items WHERE action IN ('add', 'lift', 'cooldown')

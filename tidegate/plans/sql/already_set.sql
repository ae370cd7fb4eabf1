-- The qualifying items that are protected for other reasons.
-- uses: current_usage, other_items
SELECT * FROM other_items WHERE qid IN (SELECT qid FROM current_usage WHERE usage_count >= 500)

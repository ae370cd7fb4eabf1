-- The usage rows with both an item and a count.
SELECT * FROM usage_snapshots WHERE qid IS NOT NULL AND usage_count IS NOT NULL

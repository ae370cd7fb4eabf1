-- Each item's usage in the newest list.
-- uses: usage_by_date
SELECT qid, usage_count
FROM usage_by_date
WHERE snapshot_date = (SELECT max(snapshot_date) FROM usage_snapshots)

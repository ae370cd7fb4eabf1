-- Each item's usage in each list.
SELECT snapshot_date, qid, max(usage_count) AS usage_count
FROM usage_snapshots
WHERE qid IS NOT NULL AND usage_count IS NOT NULL
GROUP BY snapshot_date, qid

-- Each date's list, compared with the nearest earlier one that has items.
-- uses: usage_by_date
WITH dates AS (
    SELECT day,
           (SELECT max(snapshot_date) FROM usage_by_date WHERE snapshot_date < day) AS predecessor
    FROM (SELECT snapshot_date AS day FROM usage_snapshots UNION SELECT snapshot_date
        FROM snapshot_manifests)
), counted AS (
    SELECT day AS snapshot_date, day IN (SELECT snapshot_date FROM snapshot_manifests) AS announced,
           (SELECT count(*) FROM usage_snapshots WHERE snapshot_date = day) AS row_count,
           (SELECT count(*) FROM usage_by_date WHERE snapshot_date = day) AS listed_items,
           (SELECT count(*) FROM usage_by_date AS old
            WHERE snapshot_date = predecessor AND usage_count >= 500 AND NOT EXISTS (
                SELECT * FROM usage_by_date AS new WHERE new.snapshot_date = day
                    AND new.qid = old.qid
            )) AS vanished_items,
           (SELECT count(*) FROM usage_by_date WHERE snapshot_date = predecessor) AS listed_before
    FROM dates
)
SELECT * EXCLUDE (listed_before), listed_items < 0.8 * listed_before AS shrunk FROM counted

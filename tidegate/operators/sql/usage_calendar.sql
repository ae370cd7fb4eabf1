-- The dates of the usage lists, numbered from 1 and backwards from 0.
SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS list_no,
       row_number() OVER (ORDER BY snapshot_date DESC) - 1 AS lists_after
FROM (SELECT DISTINCT snapshot_date FROM usage_snapshots)

-- Each item's state in each list: protected if it reached 500 more recently than it fell below 300.
-- uses: usage_grid
SELECT *, CASE WHEN is_protected <> lag(is_protected, 1, false) OVER (
                   PARTITION BY qid ORDER BY snapshot_date
               ) THEN CASE WHEN is_protected THEN 'add' ELSE 'lift' END END AS transition
FROM (
    SELECT snapshot_date, qid, usage_count,
           max(CASE WHEN usage_count >= 500 THEN list_no ELSE 0 END) OVER so_far
           > max(CASE WHEN usage_count >= 300 THEN 0 ELSE list_no END) OVER so_far AS is_protected
    FROM usage_grid
    WINDOW so_far AS (PARTITION BY qid ORDER BY list_no)
)

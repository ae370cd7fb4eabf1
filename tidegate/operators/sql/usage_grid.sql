-- Every item that ever had usage, in every list, with its usage there and in the list before.
-- uses: usage_calendar, usage_by_date
SELECT snapshot_date, list_no, lists_after, qid, usage_count,
       lag(usage_count) OVER (PARTITION BY qid ORDER BY list_no) AS old_usage
FROM (
    SELECT qid, unnest((SELECT list(list_no) FROM usage_calendar)) AS list_no
    FROM (SELECT DISTINCT qid FROM usage_by_date)
)
JOIN usage_calendar USING (list_no)
LEFT JOIN usage_by_date USING (snapshot_date, qid)

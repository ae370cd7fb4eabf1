-- The usage history, in which each delivered list replaces the stored one.
-- uses: parsed_usage_lines, usage_by_date
SELECT snapshot_date, qid, max(usage_count) AS usage_count, 'delivery' AS origin
FROM parsed_usage_lines WHERE bad_line IS NULL
GROUP BY snapshot_date, qid
UNION ALL
SELECT *, 'stored' FROM usage_by_date
WHERE snapshot_date NOT IN (SELECT snapshot_date FROM parsed_usage_lines WHERE bad_line IS NULL)

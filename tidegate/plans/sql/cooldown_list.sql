-- The cooldown list in pages of a thousand links.
-- uses: sort_by_usage
SELECT (position - 1) // 1000 + 1 AS page_no, count(*) AS items,
       string_agg('{{Q|' || qid || '}}', ', ' ORDER BY position) AS cooldown_list
FROM sort_by_usage WHERE action = 'cooldown'
GROUP BY page_no

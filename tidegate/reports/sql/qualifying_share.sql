-- Each list's qualifying items as a share of the newest total known by its day.
-- uses: usage_calendar, usage_by_date, scan_site_stats_json
WITH counted AS (
    SELECT snapshot_date, count(qid) AS listed_items,
           count(*) FILTER (usage_count >= 500) AS qualifying_items,
           (SELECT first(total_items ORDER BY fetched_at DESC, fetch_id DESC)
            FROM scan_site_stats_json
            WHERE total_items IS NOT NULL AND epoch(fetched_at) < epoch(snapshot_date + 1))
                AS total_items
    FROM usage_calendar LEFT JOIN usage_by_date USING (snapshot_date)
    GROUP BY snapshot_date
), rounded AS (
    SELECT *, CASE WHEN total_items > 0 THEN total_items::HUGEINT END AS total,
           qualifying_items * 1000000 // total AS whole, qualifying_items * 1000000 % total AS rest,
           whole + (2 * rest + whole % 2 > total)::INTEGER AS units
    FROM counted
)
SELECT snapshot_date, listed_items, qualifying_items, total_items,
       100 * qualifying_items / total AS qualifying_percent,
       (units // 10000) || '.' || lpad((units % 10000)::VARCHAR, 4, '0') AS percent_text
FROM rounded

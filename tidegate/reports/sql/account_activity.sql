-- Each account's protection events per month, with its share and rank.
-- uses: protection_events
SELECT log_month, actor_id, username,
       count(*) FILTER (log_action = 'protect') AS protects,
       count(*) FILTER (log_action = 'modify') AS modifies,
       count(*) FILTER (log_action = 'unprotect') AS unprotects,
       count(DISTINCT qid) AS item_count,
       count(*) / sum(count(*)) OVER (PARTITION BY log_month) AS month_share,
       rank() OVER (PARTITION BY log_month ORDER BY count(*) DESC) AS month_rank
FROM (SELECT *, (log_ts // 100000000)::INTEGER AS log_month FROM protection_events)
GROUP BY log_month, actor_id, username

-- The weekly run's summary, without the locations of its inputs.
-- uses: weekly_run, classify_items, declared_outcomes, scan_site_stats_json, scan_blacklist_json
WITH total AS (
    SELECT first(total_items ORDER BY fetched_at DESC, fetch_id DESC) AS items
    FROM scan_site_stats_json WHERE total_items IS NOT NULL
), stats AS (
    SELECT direction, string_agg(outcome || '=' || cases, ',' ORDER BY ordinal) AS listing
    FROM (SELECT direction, outcome, count(*) AS cases FROM weekly_run GROUP BY ALL)
    JOIN declared_outcomes USING (direction, outcome)
    GROUP BY direction
)
SELECT '2026-07-03, 22:00:00' AS run_time, 500::BIGINT AS add_threshold,
       300::BIGINT AS lift_threshold, 1000::BIGINT AS add_limit, 100::BIGINT AS lift_limit,
       NULL::BIGINT AS hard_limit, NULL::BIGINT AS min_subscribers,
       count(usage_count) AS listed_items,
       count(*) FILTER (usage_count >= 500) AS qualifying_items,
       100 * qualifying_items / (SELECT items FROM total WHERE items > 0) AS qualifying_percent,
       (SELECT items FROM total) AS total_items,
       (SELECT count(*) FROM scan_blacklist_json) AS blacklist_entries,
       count(*) FILTER (state <> 'unprotected') AS n_protected,
       count(*) FILTER (state = 'managed') AS n_managed,
       count(*) FILTER (state = 'other') AS n_other,
       count(*) FILTER (action = 'already_set') AS n_already_set,
       count(*) FILTER (action = 'add') AS n_to_add,
       count(*) FILTER (action = 'lift') AS n_to_lift,
       count(*) FILTER (action = 'cooldown') AS n_in_cooldown,
       coalesce(string_agg('{{Q|' || qid || '}}', ', ' ORDER BY usage_count DESC, qid)
                FILTER (action = 'cooldown'), '') AS cooldown_list,
       (SELECT count(*) FROM weekly_run WHERE direction = 'add' AND outcome = 'successful')
           AS added,
       (SELECT count(*) FROM weekly_run WHERE direction = 'lift' AND outcome = 'successful')
           AS lifted,
       coalesce((SELECT listing FROM stats WHERE direction = 'add'), '') AS add_stats,
       coalesce((SELECT listing FROM stats WHERE direction = 'lift'), '') AS lift_stats
FROM classify_items

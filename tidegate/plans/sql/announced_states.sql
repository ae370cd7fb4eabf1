-- The announced lists run one by one: all restrictions after each run, and the run's figures.
-- uses: announced_lists, usage_by_date, protection_events, verify_legacy, scan_blacklist_json
WITH RECURSIVE states AS (
    SELECT 0 AS run_no,
           list(struct_pack(pr_page, pr_type, pr_level, pr_expiry, since := 0)) AS restrictions,
           0::BIGINT AS set_rows, 0::BIGINT AS added, 0::BIGINT AS lifted
    FROM page_restrictions
    UNION ALL (
        WITH this_run AS (
            SELECT announced_lists.* FROM states
            JOIN announced_lists ON announced_lists.run_no = states.run_no + 1
        ), standing AS (
            SELECT *, coalesce(pr_type = 'edit' AND pr_level = 'autoconfirmed'
                AND pr_expiry = 'infinity', false) AS is_target
            FROM (SELECT unnest(restrictions, recursive := true) FROM states)
        ), owners AS (
            SELECT qid, username, coalesce(username = 'policy_bot'
                OR qid IN (SELECT qid FROM legacy_protections), false) AS managed
            FROM (
                SELECT qid, username, 0 AS since, log_ts, log_id
                FROM protection_events JOIN standing ON page_id = pr_page
                WHERE is_target AND known_actor AND log_action <> 'unprotect'
                UNION ALL
                SELECT qid, 'policy_bot', since, 0, 0
                FROM item_pages JOIN standing ON page_id = pr_page WHERE since > 0
            )
            QUALIFY row_number()
                OVER (PARTITION BY qid ORDER BY since DESC, log_ts DESC, log_id DESC) = 1
        ), classified AS (
            SELECT qid, username, managed,
                   CASE WHEN managed IS NULL AND usage_count >= 500 THEN 'add'
                        WHEN NOT managed AND usage_count >= 500 THEN 'already_set'
                        WHEN managed AND username IS NOT NULL AND coalesce(usage_count < 300, true)
                            THEN 'lift'
                        WHEN managed AND username IS NOT NULL AND usage_count < 500 THEN 'cooldown'
                   END AS action
            FROM (SELECT qid, usage_count FROM usage_by_date JOIN this_run USING (snapshot_date))
            FULL JOIN owners USING (qid)
        ), accepted AS (
            SELECT action, page_id
            FROM classified JOIN item_pages USING (qid) LEFT JOIN verify_legacy USING (qid)
            LEFT JOIN (SELECT pr_page, bool_and(is_target) AS only_target FROM standing GROUP BY 1)
                ON page_id = pr_page
            WHERE NOT coalesce(qid IN (SELECT qid FROM apply_failures), false) AND CASE action
                WHEN 'add' THEN pr_page IS NULL AND NOT is_redirect
                    AND NOT coalesce(qid IN (SELECT qid FROM scan_blacklist_json), false)
                WHEN 'lift' THEN only_target AND (username = 'policy_bot' OR verified) END
        ), afterwards AS (
            SELECT * EXCLUDE (is_target) FROM standing
            WHERE pr_page NOT IN (SELECT page_id FROM accepted)
            UNION ALL
            SELECT page_id, 'edit', 'autoconfirmed', 'infinity', (SELECT run_no FROM this_run)
            FROM accepted WHERE action = 'add'
        )
        SELECT run_no,
               (SELECT list(struct_pack(pr_page, pr_type, pr_level, pr_expiry, since))
                FROM afterwards),
               (SELECT 2 * count(managed) + count(action) FROM classified),
               (SELECT count(*) FROM accepted WHERE action = 'add'),
               (SELECT count(*) FROM accepted WHERE action = 'lift')
        FROM this_run
    )
)
SELECT * FROM states LEFT JOIN announced_lists USING (run_no)

-- Each change of the run with the outcome of undoing it, and the restrictions that are left then.
-- uses: later_events, scan_blacklist_json
WITH changes AS (
    SELECT qid, log_id, log_ts, if(log_action = 'protect', 'lift', 'add') AS direction
    FROM later_events
    WHERE by_bot AND log_action <> 'modify' AND log_ts >= 20260703220000
    QUALIFY row_number() OVER (PARTITION BY qid ORDER BY log_ts DESC, log_id DESC) = 1
), pages AS (
    SELECT qid, is_redirect,
           coalesce(string_agg(concat(pr_type, '/', pr_level, '/', pr_expiry), ';' ORDER BY pr_type)
               FILTER (pr_type IS NOT NULL), '') AS found
    FROM item_pages LEFT JOIN later_restrictions ON page_id = pr_page
    GROUP BY qid, is_redirect
), checked AS (
    SELECT qid, log_id, direction, coalesce(found, '') AS found,
           CASE WHEN EXISTS (
                    SELECT 1 FROM later_events AS event WHERE event.qid = changes.qid
                        AND (event.log_ts, event.log_id) > (changes.log_ts, changes.log_id)
                ) THEN 'superseded'
                WHEN direction = 'add' AND qid IN (SELECT qid FROM scan_blacklist_json)
                    THEN 'blacklisted'
                WHEN is_redirect IS NULL THEN 'itemnotexists'
                WHEN direction = 'add' AND is_redirect THEN 'itemisredirect'
                WHEN direction = 'add' AND found <> '' THEN 'itemhassomeprotection'
                WHEN direction = 'lift' AND found <> 'edit/autoconfirmed/infinity'
                    THEN 'itemisnotsemiprotected'
                WHEN qid IN (SELECT qid FROM apply_failures) THEN 'savefailed'
                ELSE 'successful' END AS outcome
    FROM changes LEFT JOIN pages USING (qid)
)
SELECT qid, log_id, direction, outcome,
       CASE WHEN outcome <> 'successful' THEN found
            WHEN direction = 'add' THEN 'edit/autoconfirmed/infinity'
            ELSE '' END AS restrictions_after
FROM checked

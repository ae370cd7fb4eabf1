-- Whether each command of the run holds a week later, was undone, or was never carried out.
-- uses: emit_changes, later_events
WITH found AS (
    SELECT qid, direction, page_id,
           coalesce(string_agg(concat(pr_type, '/', pr_level, '/', pr_expiry), ';' ORDER BY pr_type)
               FILTER (pr_type IS NOT NULL), '') AS found_restrictions,
           CASE direction
               WHEN 'add' THEN count(*) FILTER (
                   pr_type = 'edit' AND pr_level = 'autoconfirmed' AND pr_expiry = 'infinity') > 0
               ELSE count(*) FILTER (pr_type = 'edit') = 0 END AS holds
    FROM emit_changes LEFT JOIN later_restrictions ON page_id = pr_page
    GROUP BY qid, direction, page_id
), applied AS (
    SELECT qid, log_id, log_ts FROM emit_changes JOIN later_events USING (qid)
    WHERE by_bot AND log_ts >= 20260703220000
        AND log_action = CASE direction WHEN 'add' THEN 'protect' ELSE 'unprotect' END
    QUALIFY row_number() OVER (PARTITION BY qid ORDER BY log_ts, log_id) = 1
), afterwards AS (
    SELECT qid, log_actor FROM applied JOIN later_events AS event USING (qid)
    WHERE (event.log_ts, event.log_id) > (applied.log_ts, applied.log_id)
    QUALIFY row_number() OVER (PARTITION BY qid ORDER BY event.log_ts DESC, event.log_id DESC) = 1
)
SELECT qid, direction, page_id, found_restrictions, log_id AS applied_log_id,
       CASE WHEN holds THEN 'confirmed' WHEN log_id IS NOT NULL THEN 'undone'
           ELSE 'not_applied' END AS status,
       CASE WHEN NOT holds THEN log_actor END AS undone_by
FROM found LEFT JOIN applied USING (qid) LEFT JOIN afterwards USING (qid)

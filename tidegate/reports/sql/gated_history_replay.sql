-- All lists played through one by one under the suggested size limits.
-- uses: usage_calendar, usage_grid, calibrate_gate_limits
WITH RECURSIVE limits AS (
    SELECT max(suggested_limit) FILTER (direction = 'add') AS adds,
           max(suggested_limit) FILTER (direction = 'lift') AS lifts
    FROM calibrate_gate_limits
), replay AS (
    SELECT list_no, qid, false AS to_add, false AS to_lift,
           coalesce(usage_count >= 500, false) AS is_on
    FROM usage_grid WHERE list_no = 1
    UNION ALL
    SELECT list_no, qid, to_add, to_lift,
           CASE WHEN to_add THEN count(*) FILTER (to_add) OVER () <= (SELECT adds FROM limits)
                WHEN to_lift THEN count(*) FILTER (to_lift) OVER () > (SELECT lifts FROM limits)
                ELSE is_on END
    FROM (
        SELECT next.list_no, next.qid, is_on,
               NOT is_on AND coalesce(usage_count >= 500, false) AS to_add,
               is_on AND coalesce(usage_count < 300, true) AS to_lift
        FROM replay JOIN usage_grid AS next ON next.qid = replay.qid
            AND next.list_no = replay.list_no + 1
    )
)
SELECT snapshot_date, count(*) FILTER (to_add) AS n_to_add, count(*) FILTER (to_lift) AS n_to_lift,
       n_to_add > (SELECT adds FROM limits) AS add_held,
       n_to_lift > (SELECT lifts FROM limits) AS lift_held,
       count(*) FILTER (is_on) AS protected_after
FROM usage_calendar LEFT JOIN replay USING (list_no)
WHERE list_no > 1
GROUP BY snapshot_date

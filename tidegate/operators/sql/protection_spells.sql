-- Each stretch of an item's events up to an unprotect that holds a protect or modify.
-- uses: protection_events
SELECT qid, row_number() OVER (PARTITION BY qid ORDER BY stretch) AS spell_no,
       min(log_ts) AS start_ts, max(log_ts) FILTER (log_action = 'unprotect') AS end_ts,
       first(actor_id ORDER BY log_ts, log_id) AS opened_by,
       max(actor_id) FILTER (log_action = 'unprotect') AS closed_by,
       count(*) FILTER (log_action <> 'unprotect') - 1 AS adjustments
FROM (
    SELECT *, count(*) FILTER (log_action = 'unprotect') OVER (
        PARTITION BY qid ORDER BY log_ts, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS stretch
    FROM protection_events
)
GROUP BY qid, stretch
HAVING bool_or(log_action <> 'unprotect')

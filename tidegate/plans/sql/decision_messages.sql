-- One numbered log line per decision, lifts first.
-- uses: declared_outcomes, reconcile_ungated, latest_protection, lookup_item_state
SELECT row_number() OVER (ORDER BY direction DESC, position) AS line_no, direction, qid, outcome,
       CASE outcome WHEN 'successful' THEN 'INFO' WHEN 'savefailed' THEN 'ERROR'
           ELSE 'WARNING' END AS severity,
       concat(direction, ' ', qid, ': ', label, ' (',
              coalesce('used by ' || usage_count || ' pages', 'not in the usage list'),
              '; last touched by ' || username,
              CASE WHEN outcome IN ('itemhassomeprotection', 'itemisnotsemiprotected')
                  THEN '; restrictions found: ' || coalesce(nullif(restrictions, ''), 'none') END,
              ')') AS message
FROM reconcile_ungated
JOIN declared_outcomes USING (direction, outcome)
LEFT JOIN latest_protection USING (qid)
LEFT JOIN lookup_item_state USING (qid)

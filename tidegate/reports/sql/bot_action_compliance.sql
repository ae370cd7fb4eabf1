-- Each of the job's changes against the list in force on its day.
-- uses: protection_events, usage_calendar, usage_by_date
SELECT log_id, qid, log_action, snapshot_date, usage_count,
       CASE log_action WHEN 'protect' THEN coalesce(usage_count >= 500, false)
                       ELSE coalesce(usage_count < 300, true) END AS compliant
FROM (
    SELECT *, (SELECT max(snapshot_date) FROM usage_calendar WHERE snapshot_date <= event_time)
        AS snapshot_date
    FROM protection_events
    WHERE by_bot AND log_action <> 'modify'
) LEFT JOIN usage_by_date USING (snapshot_date, qid)
WHERE snapshot_date IS NOT NULL

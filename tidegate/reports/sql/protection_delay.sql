-- The wait from newly qualifying to the next protect event, per list.
-- uses: usage_calendar, usage_grid, protection_events
SELECT snapshot_date, count(qid) AS newcomers, count(delay) AS protected_later,
       median(delay)::DOUBLE AS median_seconds, max(delay) AS max_seconds
FROM usage_calendar LEFT JOIN (
    SELECT snapshot_date, qid, date_diff('second', snapshot_date::TIMESTAMP, (
        SELECT min(event_time) FROM protection_events AS event
        WHERE event.qid = usage_grid.qid AND log_action = 'protect' AND event_time >= snapshot_date
    )) AS delay
    FROM usage_grid
    WHERE usage_count >= 500 AND coalesce(old_usage < 500, true)
) USING (snapshot_date)
WHERE list_no > 1
GROUP BY snapshot_date

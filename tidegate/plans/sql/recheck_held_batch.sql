-- The candidates of the list before last, with their outcome under the newest usage.
-- uses: usage_calendar, usage_by_date, current_usage, latest_protection, item_obstacles
SELECT direction, qid, planned_usage, usage_count,
       CASE WHEN direction = 'add' THEN CASE WHEN usage_count >= 500 THEN on_add
           ELSE 'belowlimit' END
            ELSE CASE WHEN usage_count >= 500 THEN 'overlimit' ELSE on_lift END END AS outcome
FROM (
    SELECT qid, usage_count AS planned_usage,
           CASE WHEN managed IS NULL AND usage_count >= 500 THEN 'add'
                WHEN managed AND username IS NOT NULL AND coalesce(usage_count < 300, true)
                    THEN 'lift'
           END AS direction
    FROM (SELECT * FROM usage_by_date JOIN usage_calendar USING (snapshot_date)
        WHERE lists_after = 1)
    FULL JOIN latest_protection USING (qid)
)
JOIN item_obstacles USING (qid)
LEFT JOIN current_usage USING (qid)
WHERE direction IS NOT NULL AND (SELECT count(*) FROM usage_calendar) >= 2

-- Each later list's changes against three times their average.
-- uses: usage_calendar, hysteresis_history
SELECT *, changes > suggested_limit AS exceeds
FROM (
    SELECT snapshot_date, transition AS direction, count(qid) AS changes,
           ceil(3 * sum(count(qid)) OVER alike / count(*) OVER alike)::BIGINT AS suggested_limit
    FROM (SELECT snapshot_date, unnest(['add', 'lift']) AS transition FROM usage_calendar
        WHERE list_no > 1)
    LEFT JOIN hysteresis_history USING (snapshot_date, transition)
    GROUP BY snapshot_date, transition
    WINDOW alike AS (PARTITION BY transition)
)

-- Each list's qualifying items, and those with a spell across the start of its day.
-- uses: usage_calendar, usage_by_date, protection_spells
SELECT snapshot_date, count(qid) AS qualifying_items, count(*) FILTER (covered) AS covered_items,
       covered_items / nullif(qualifying_items, 0) AS coverage,
       coalesce(sum(usage_count) FILTER (NOT covered), 0)::BIGINT AS exposed_usage
FROM usage_calendar LEFT JOIN (
    SELECT *, EXISTS (
        SELECT * FROM protection_spells AS spell
        WHERE spell.qid = listed.qid AND start_ts < midnight AND coalesce(end_ts >= midnight, true)
    ) AS covered
    FROM (
        SELECT *, strftime(snapshot_date, '%Y%m%d000000')::BIGINT AS midnight FROM usage_by_date
    ) AS listed
    WHERE usage_count >= 500
) USING (snapshot_date)
GROUP BY snapshot_date

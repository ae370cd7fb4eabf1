-- The spells opened, closed and still open on every day.
-- uses: protection_spells
WITH edges AS (
    SELECT strptime(start_ts::VARCHAR, '%Y%m%d%H%M%S')::DATE AS log_date, 1 AS step
    FROM protection_spells
    UNION ALL
    SELECT strptime(end_ts::VARCHAR, '%Y%m%d%H%M%S')::DATE, -1 FROM protection_spells
)
SELECT log_date, count(*) FILTER (step = 1) AS opened, count(*) FILTER (step = -1) AS closed,
       (sum(sum(step)) OVER (ORDER BY log_date))::BIGINT AS open_at_end
FROM (
    SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS log_date
    FROM edges
) LEFT JOIN edges USING (log_date)
GROUP BY log_date

-- Items and usage per level of use and state, with subtotals.
-- uses: classify_items
SELECT coalesce(band, 'all') AS band, coalesce(state, 'all') AS state, item_count, usage_sum,
       item_count / max(item_count) FILTER (state IS NULL) OVER (PARTITION BY band) AS share_of_band
FROM (
    SELECT CASE WHEN usage_count IS NULL THEN 'missing' WHEN usage_count < 300 THEN 'under_300'
                WHEN usage_count < 500 THEN '300_499' WHEN usage_count < 1000 THEN '500_999'
                WHEN usage_count < 10000 THEN '1000_9999' ELSE '10000_up' END AS band,
           state, count(*) AS item_count, coalesce(sum(usage_count), 0)::BIGINT AS usage_sum
    FROM classify_items
    GROUP BY CUBE (band, state)
    HAVING count(*) > 0
)

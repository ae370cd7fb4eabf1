-- The set sizes under other pairs of thresholds.
-- uses: current_usage, latest_protection
WITH items AS (
    SELECT *, managed AND username IS NOT NULL AS liftable
    FROM current_usage FULL JOIN latest_protection USING (qid)
)
SELECT add_threshold, lift_threshold,
       (SELECT count(*) FROM items WHERE managed IS NULL AND usage_count >= add_threshold)
           AS n_to_add,
       (SELECT count(*) FROM items WHERE liftable AND coalesce(usage_count, 0) < lift_threshold)
           AS n_to_lift,
       (SELECT count(*) FROM items
        WHERE liftable AND usage_count >= lift_threshold AND usage_count < add_threshold)
            AS n_in_cooldown,
       (SELECT count(*) FROM items WHERE NOT managed AND usage_count >= add_threshold)
           AS n_already_set
FROM (SELECT unnest([300, 500, 1000, 2000, 5000])::BIGINT AS add_threshold)
JOIN (SELECT unnest([100, 200, 300, 500, 1000])::BIGINT AS lift_threshold)
    ON lift_threshold <= add_threshold

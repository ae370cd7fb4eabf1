-- The changes and the extra protection over all lists, per lift threshold.
-- uses: usage_grid
WITH states AS (
    SELECT *, max(CASE WHEN usage_count >= 500 THEN list_no ELSE 0 END) OVER so_far
              > max(CASE WHEN usage_count >= lift_threshold THEN 0 ELSE list_no END)
                  OVER so_far AS is_on
    FROM (SELECT *, unnest([100, 200, 300, 400, 500]) AS lift_threshold FROM usage_grid)
    WINDOW so_far AS (PARTITION BY lift_threshold, qid ORDER BY list_no)
), steps AS (
    SELECT *, lag(is_on, 1, false)
        OVER (PARTITION BY lift_threshold, qid ORDER BY list_no) AS was_on
    FROM states
), counted AS (
    SELECT *, count(*) FILTER (is_on AND NOT was_on)
        OVER (PARTITION BY lift_threshold, qid) AS item_adds
    FROM steps
)
SELECT lift_threshold::BIGINT AS lift_threshold,
       count(*) FILTER (is_on AND NOT was_on) AS adds,
       count(*) FILTER (was_on AND NOT is_on) AS lifts,
       count(DISTINCT qid) FILTER (item_adds >= 2) AS flapping_items,
       count(*) FILTER (is_on AND usage_count < 500) AS cooldown_rows,
       count(*) FILTER (is_on AND lists_after = 0) AS protected_at_end
FROM (SELECT unnest([100, 200, 300, 400, 500]) AS lift_threshold) LEFT JOIN counted
    USING (lift_threshold)
GROUP BY ALL

-- Capped runs played through one by one. Each reaches as many places further as the last one freed.
-- uses: reconcile_ungated
WITH RECURSIVE runs AS (
    SELECT direction, 1 AS run_no, 1::BIGINT AS first_place, (count(*) + 3) // 4 AS last_place
    FROM reconcile_ungated GROUP BY direction
    UNION ALL
    SELECT direction, run_no + 1, last_place + 1, last_place + count(*)
    FROM runs JOIN reconcile_ungated USING (direction)
    WHERE position BETWEEN first_place AND last_place AND outcome = 'successful'
    GROUP BY direction, run_no, last_place
)
SELECT queue.direction, qid, outcome, run_no AS first_run,
       run_no IS NOT NULL AND outcome = 'successful' AS changed
FROM reconcile_ungated AS queue
LEFT JOIN runs ON runs.direction = queue.direction AND position BETWEEN first_place AND last_place

-- Every candidate's position and outcome, with oversized batches held.
-- uses: reconcile_ungated, batch_gate
SELECT direction, qid, CASE WHEN is_open THEN position END AS position, usage_count,
       CASE WHEN is_open THEN outcome ELSE 'held' END AS outcome
FROM reconcile_ungated JOIN batch_gate USING (direction)

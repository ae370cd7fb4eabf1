-- The number of decisions with each declared outcome.
-- uses: declared_outcomes, reconcile_ungated
SELECT direction, outcome, ordinal, count(qid) AS cases, count(qid) > 0 AS shown, label
FROM declared_outcomes LEFT JOIN reconcile_ungated USING (direction, outcome)
GROUP BY direction, outcome, ordinal, label

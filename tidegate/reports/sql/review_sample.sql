-- The twenty candidates with the smallest digests per direction and outcome.
-- uses: reconcile_ungated
SELECT qid, direction, outcome, usage_count,
       count(*) OVER (PARTITION BY direction, outcome) AS stratum_size,
       greatest(count(*) OVER (PARTITION BY direction, outcome) / 20, 1) AS weight
FROM reconcile_ungated
QUALIFY row_number() OVER (PARTITION BY direction, outcome ORDER BY sha256(qid)) <= 20

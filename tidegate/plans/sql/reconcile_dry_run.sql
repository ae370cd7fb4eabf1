-- The decisions of a rehearsal, in which no write can fail.
-- uses: reconcile_ungated
SELECT * REPLACE (replace(outcome, 'savefailed', 'successful') AS outcome) FROM reconcile_ungated

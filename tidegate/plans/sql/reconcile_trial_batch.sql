-- The decisions of a run that is capped at ten attempts per direction.
-- uses: reconcile_ungated
SELECT * FROM reconcile_ungated WHERE position <= 10

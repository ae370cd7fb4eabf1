-- The ten candidates per direction that a capped run attempts.
-- uses: processing_order
SELECT * FROM processing_order WHERE position <= 10

-- The outcomes that occur, as the report lists them.
-- uses: outcome_counts
SELECT direction, ordinal, label, cases FROM outcome_counts WHERE shown

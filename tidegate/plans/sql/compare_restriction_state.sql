-- Whether each item has no restriction, or just the one that the job sets.
-- uses: lookup_item_state
SELECT qid, is_unprotected, is_semiprotected FROM lookup_item_state

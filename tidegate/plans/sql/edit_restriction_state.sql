-- Each item's restrictions after an add and after a lift.
-- uses: lookup_item_state
SELECT qid, after_add, after_lift FROM lookup_item_state

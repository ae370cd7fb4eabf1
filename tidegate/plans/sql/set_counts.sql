-- The numbers of listed and qualifying items, and the sizes of the item sets and of both lists.
-- uses: summary_figures
SELECT listed_items, qualifying_items, n_protected, n_managed, n_other, n_already_set,
       n_to_add, n_to_lift, n_in_cooldown,
       (SELECT count(DISTINCT qid) FROM legacy_protections) AS legacy_items, blacklist_entries
FROM summary_figures

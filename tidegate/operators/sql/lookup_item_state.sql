-- Each item's restrictions, now and after an add or a lift.
SELECT qid, is_redirect, array_to_string(entries, ';') AS restrictions,
       entries = [] AS is_unprotected,
       entries = ['edit/autoconfirmed/infinity'] AS is_semiprotected,
       array_to_string(before_edit || ['edit/autoconfirmed/infinity'] || after_edit, ';')
           AS after_add,
       array_to_string(before_edit || after_edit, ';') AS after_lift
FROM (
    SELECT qid, is_redirect,
           coalesce(list(entry ORDER BY pr_type) FILTER (pr_type IS NOT NULL), []) AS entries,
           coalesce(list(entry ORDER BY pr_type) FILTER (pr_type < 'edit'), []) AS before_edit,
           coalesce(list(entry ORDER BY pr_type) FILTER (pr_type > 'edit'), []) AS after_edit
    FROM item_pages LEFT JOIN (
        SELECT *, concat(pr_type, '/', pr_level, '/', pr_expiry) AS entry FROM page_restrictions
    ) ON page_id = pr_page
    GROUP BY page_id, qid, is_redirect
)

-- The items whose restrictions differ a week later, and the direction that each state is open to.
WITH entries AS (
    SELECT *, concat(pr_type, '/', pr_level, '/', pr_expiry) AS entry FROM (
        SELECT *, false AS is_later FROM page_restrictions
        UNION ALL
        SELECT *, true FROM later_restrictions
    )
), states AS (
    SELECT qid, page_id,
           coalesce(string_agg(entry, ';' ORDER BY pr_type) FILTER (NOT is_later), '') AS earlier,
           coalesce(string_agg(entry, ';' ORDER BY pr_type) FILTER (is_later), '') AS later
    FROM item_pages JOIN entries ON page_id = pr_page
    GROUP BY qid, page_id
)
SELECT qid, page_id, earlier AS restrictions_before,
       CASE earlier WHEN '' THEN 'add' WHEN 'edit/autoconfirmed/infinity' THEN 'lift' END
           AS open_to_before,
       later AS restrictions_after,
       CASE later WHEN '' THEN 'add' WHEN 'edit/autoconfirmed/infinity' THEN 'lift' END
           AS open_to_after
FROM states
WHERE earlier <> later

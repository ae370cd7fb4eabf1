-- The stretches of versions in which each restriction stood.
-- uses: announced_states
SELECT pr_page, pr_type, since AS from_version,
       nullif(max(run_no), (SELECT max(run_no) FROM announced_states)) + 1 AS to_version,
       pr_level, pr_expiry
FROM (SELECT run_no, unnest(restrictions, recursive := true) FROM announced_states)
GROUP BY pr_page, pr_type, since, pr_level, pr_expiry

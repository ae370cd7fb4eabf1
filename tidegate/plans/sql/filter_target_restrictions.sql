-- The restrictions that equal the one that the job sets.
SELECT * FROM page_restrictions
WHERE pr_type = 'edit' AND pr_level = 'autoconfirmed' AND pr_expiry = 'infinity'

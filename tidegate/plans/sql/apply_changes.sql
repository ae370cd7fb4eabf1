-- The restrictions after all commands.
-- uses: emit_changes
SELECT * FROM page_restrictions
WHERE NOT (pr_type = 'edit'
    AND pr_page IN (SELECT page_id FROM emit_changes WHERE direction = 'lift'))
UNION ALL
SELECT page_id, kind, level, expiry FROM emit_changes WHERE direction = 'add'

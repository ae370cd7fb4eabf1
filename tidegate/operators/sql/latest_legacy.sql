-- Each listed item's legacy entry with the highest log id.
SELECT qid, log_id, admin_name, count(*) OVER (PARTITION BY qid) AS entries
FROM legacy_protections
WHERE qid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY qid ORDER BY log_id DESC NULLS LAST, admin_name DESC NULLS LAST
) = 1

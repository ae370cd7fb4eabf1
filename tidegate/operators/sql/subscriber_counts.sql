-- The number of subscribers in each item's newest usable response, up to 500.
-- uses: response_lists
SELECT qid, CASE WHEN entries IS NOT NULL THEN response_id END AS response_id,
       least(coalesce(len(entries), 0), 500) AS subscribers
FROM response_lists
QUALIFY row_number() OVER (
    PARTITION BY qid ORDER BY entries IS NULL, fetched_at DESC, response_lists.response_id DESC
) = 1

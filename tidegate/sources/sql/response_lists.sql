-- Every saved subscriber response with the list for its own item; null if it is unusable.
SELECT response_id, qid, fetched_at,
       CASE WHEN json_type(found) = 'ARRAY' THEN json_extract(found, '$[*]') END AS entries
FROM (
    SELECT *, CASE WHEN json_valid(payload) THEN json_extract(
        payload,
        '/query/subscribers/' || replace(replace(qid, '~', '~0'), '/', '~1') || '/subscribers'
    ) END AS found
    FROM subscriber_responses
)

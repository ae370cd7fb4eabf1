-- Every string in a blacklist document that is a JSON array.
SELECT doc_id, position::INTEGER AS position, element ->> '$' AS qid
FROM (
    SELECT doc_id, unnest(elements) AS element, generate_subscripts(elements, 1) AS position
    FROM (
        SELECT doc_id, CASE WHEN json_valid(payload)
            THEN json_extract(payload, '$[*]') END AS elements
        FROM blacklist_docs
    )
)
WHERE json_type(element) = 'VARCHAR'

-- Every entry of every usable subscriber response.
-- uses: response_lists
SELECT response_id, position::INTEGER AS position, qid,
       CASE WHEN json_type(entry, '$.site') = 'VARCHAR' THEN entry ->> '$.site' END AS site
FROM (
    SELECT response_id, qid, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
    FROM (SELECT DISTINCT * FROM response_lists)
)

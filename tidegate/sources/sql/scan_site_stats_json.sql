-- The total number of items in each statistics response.
SELECT fetch_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       CASE WHEN json_type(found) IN ('BIGINT', 'UBIGINT')
              OR (json_type(found) = 'VARCHAR' AND regexp_full_match(found ->> '$', '[0-9]+'))
            THEN TRY_CAST(found ->> '$' AS BIGINT) END AS total_items
FROM (
    SELECT *, CASE WHEN json_valid(payload)
                   THEN json_extract(payload, '$.query.statistics.articles') END AS found
    FROM site_stats_responses
)

-- Each candidate's position in its direction.
-- uses: sort_by_usage
SELECT action AS direction, qid, usage_count, position FROM sort_by_usage WHERE action <> 'cooldown'

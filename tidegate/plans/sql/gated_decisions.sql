-- The weekly run's decisions, with the page of each attempted candidate.
-- uses: weekly_run, decisions
SELECT weekly_run.*, username, CASE WHEN position IS NOT NULL THEN page_id END AS page_id
FROM weekly_run JOIN decisions USING (qid)

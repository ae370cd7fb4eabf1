-- The candidates whose write the site refuses, with the refusals on record.
-- uses: reconcile_ungated
SELECT qid, direction, usage_count, count(DISTINCT failed_at) AS refusals,
       make_timestamp(epoch_us(min(failed_at))) AS first_refused_at,
       make_timestamp(epoch_us(max(failed_at))) AS last_refused_at,
       first(error_text ORDER BY failed_at DESC, error_text DESC NULLS LAST) AS last_error
FROM reconcile_ungated JOIN apply_failures USING (qid)
WHERE outcome = 'savefailed'
GROUP BY qid, direction, usage_count

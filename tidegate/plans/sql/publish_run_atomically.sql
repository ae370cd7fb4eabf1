-- What a reader finds just before and after each announced run finishes.
-- uses: announced_lists, announced_states
SELECT run.snapshot_date, moment, visible.snapshot_date AS visible_date,
       coalesce(len(visible.restrictions), 0) AS restriction_rows,
       visible.added + visible.lifted AS commands, visible.set_rows,
       report.snapshot_date AS report_date, report.added, report.lifted
FROM (
    SELECT snapshot_date, 'interrupted' AS moment, run_no - 1 AS run_no FROM announced_lists
    UNION ALL
    SELECT snapshot_date, 'finished', run_no FROM announced_lists
) AS run
JOIN announced_states AS visible ON visible.run_no = run.run_no
LEFT JOIN announced_states AS report ON report.run_no = (
    SELECT max(run_no) FROM announced_states WHERE run_no <= run.run_no AND added + lifted > 0
)

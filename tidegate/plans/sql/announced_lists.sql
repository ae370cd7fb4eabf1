-- The lists that start a run: those that have rows and are newer than all announced before them.
SELECT row_number() OVER (ORDER BY snapshot_date)::INT AS run_no, snapshot_date
FROM (
    SELECT snapshot_date FROM snapshot_manifests
    WHERE snapshot_date IN (SELECT snapshot_date FROM usage_snapshots)
    GROUP BY snapshot_date
    QUALIFY snapshot_date = max(snapshot_date) OVER (ORDER BY min(announced_at), snapshot_date)
)

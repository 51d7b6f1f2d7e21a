-- Builds on: changed_files
WITH loaded AS (FROM file_manifest JOIN changed_files USING (snapshot_id, filename) WHERE changed),
wanted AS (
    SELECT snapshot_id, max(created_at) AS cutoff,
        unnest((SELECT list(DISTINCT filename) FROM file_manifest)) AS filename
    FROM file_manifest GROUP BY snapshot_id
)
SELECT *, bool_and(effective_snapshot_id IS NOT NULL) OVER (PARTITION BY snapshot_id) AS resolvable
FROM (
    SELECT w.snapshot_id, w.filename,
        last(l.snapshot_id ORDER BY l.created_at, l.snapshot_id) AS effective_snapshot_id
    FROM wanted w LEFT JOIN loaded l ON l.filename = w.filename AND l.created_at <= w.cutoff
    GROUP BY ALL
)

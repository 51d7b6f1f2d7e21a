SELECT *,
    CASE
        WHEN baseline IS NULL THEN 'first'
        WHEN 2 * row_count::DOUBLE < baseline THEN 'low'
        WHEN row_count > 2 * baseline THEN 'high'
        ELSE 'normal'
    END AS verdict
FROM (
    SELECT snapshot_id, filename, row_count,
        median(row_count::DOUBLE) OVER (
            PARTITION BY filename ORDER BY created_at, snapshot_id
            ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        ) AS baseline
    FROM file_manifest WHERE row_count IS NOT NULL
)

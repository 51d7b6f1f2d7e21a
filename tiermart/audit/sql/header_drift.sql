WITH steps AS (
    SELECT snapshot_id, filename, string_split(header_def, ',') AS names,
        lag(names) OVER (PARTITION BY filename ORDER BY created_at, snapshot_id) AS earlier
    FROM file_manifest WHERE header_def IS NOT NULL
),
differences AS (
    SELECT *,
        list_sort(list_distinct(list_filter(names, lambda n: NOT list_contains(earlier, n))))
            AS gained,
        list_sort(list_distinct(list_filter(earlier, lambda n: NOT list_contains(names, n))))
            AS lost
    FROM steps WHERE earlier IS NOT NULL
)
SELECT snapshot_id, filename,
    if(names = earlier, 'none', if(len(gained || lost) = 0, 'reordered', 'changed')) AS drift,
    coalesce(array_to_string(gained, ','), '') AS added,
    coalesce(array_to_string(lost, ','), '') AS dropped
FROM differences

-- Builds on: raw_cells, cast_columns
WITH numbers AS (
    SELECT *,
        CASE target_type
            WHEN 'int' THEN as_int(raw_value)
            WHEN 'smallint' THEN try_cast(as_int(raw_value) AS SMALLINT)
            WHEN 'money' THEN as_money(raw_value)::DOUBLE
            ELSE as_double(raw_value)
        END AS number
    FROM raw_cells JOIN cast_columns USING (table_name, column_name)
    WHERE target_type <> 'time' AND column_name NOT IN ('order_item_id', 'payment_sequential')
),
shares AS (
    SELECT table_name, typed_name AS column_name, position,
        coalesce(sign(number) * length(bin(least(ceil(abs(number)), 1e18)::BIGINT)), 1000) AS bin,
        count(*) / any_value(row_count) AS share
    FROM numbers JOIN versions USING (table_name, _snapshot_id) GROUP BY ALL
),
compared AS (
    SELECT table_name, column_name, position,
        greatest(o.share, 1e-4) AS earlier, greatest(n.share, 1e-4) AS later
    FROM (SELECT * REPLACE (position + 1 AS position) FROM shares) o
    FULL JOIN shares n USING (table_name, column_name, position, bin)
)
SELECT table_name, _snapshot_id AS snapshot_id, column_name,
    sum((later - earlier) * (ln(later) - ln(earlier))) AS stability_index,
    stability_index > 0.25 AS has_shifted
FROM compared JOIN versions USING (table_name, position)
WHERE position > 1
GROUP BY table_name, _snapshot_id, column_name

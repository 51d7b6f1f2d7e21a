WITH figures AS (
    SELECT *,
        json_extract_string(if(json_valid(details), details, '{}'), [
            'null_count', 'duplicate_rows', 'cast_failures',
            'orphan_count', 'violations', 'unexpected_nulls'
        ]) AS counts
    FROM last_results
)
SELECT strftime(make_timestamp(epoch_us(checked_at)), '%Y-%m') AS year_month,
    r.layer, f.table_name, check_name, count(*) AS results, avg(passed::INT) AS pass_rate,
    coalesce(sum(list_sum(list_transform(
        counts, lambda n: if(regexp_full_match(n, '-?[0-9]+'), try_cast(n AS BIGINT), 0)
    ))), 0)::DECIMAL(38, 0) AS bad_rows
FROM figures f JOIN last_run_events r USING (run_id) GROUP BY ALL

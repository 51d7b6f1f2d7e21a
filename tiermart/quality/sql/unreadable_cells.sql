-- Builds on: raw_cells, cast_columns
FROM raw_cells JOIN cast_columns USING (table_name, column_name)
WHERE trim(raw_value, ' ') <> '' AND CASE target_type
    WHEN 'time' THEN as_time(raw_value) IS NULL
    WHEN 'int' THEN as_int(raw_value) IS NULL
    WHEN 'smallint' THEN try_cast(as_int(raw_value) AS SMALLINT) IS NULL
    WHEN 'money' THEN as_money(raw_value) IS NULL
    WHEN 'double' THEN as_double(raw_value) IS NULL
END

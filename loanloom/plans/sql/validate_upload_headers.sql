WITH headers AS (
    SELECT file_id, coalesce(any_value(fields) FILTER (line_no = 0), []) AS names,
        count(*) FILTER (line_no > 0) AS data_lines,
        (SELECT list(field_name) FROM ({{field_rules}})) AS required
    FROM upload_files LEFT JOIN ({{upload_lines}}) USING (file_id) GROUP BY file_id
),
differences AS (
    SELECT *, [name FOR name IN required IF NOT list_contains(names, name)] AS missing,
        [name FOR name IN list_distinct(names) IF NOT list_contains(required, name) AND name != 'mixed_type_col'] AS extra
    FROM headers
)
SELECT file_id, len(names)::INTEGER AS column_count, data_lines,
    coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(extra), ','), '') AS unknown_columns,
    len(missing) = 0 AS is_complete
FROM differences

WITH lines AS ({{upload_lines}}),
cells AS (
    SELECT file_id, data.line_no, unnest(header.fields) AS field_name,
        nullif(trim(data.fields[list_position(header.fields, unnest(header.fields))], E' \t'), '') AS value
    FROM lines AS data JOIN lines AS header USING (file_id)
    WHERE header.line_no = 0 AND data.line_no > 0 AND data.is_closed AND len(data.fields) <= len(header.fields)
)
SELECT file_id, line_no, {{feature_columns}}, max(value) FILTER (field_name = 'kredit') AS kredit
FROM cells
GROUP BY file_id, line_no

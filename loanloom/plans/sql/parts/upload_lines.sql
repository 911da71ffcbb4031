-- The non-empty lines of each upload with their unquoted fields; the header has line_no 0.
WITH files AS (
    SELECT file_id,
        [line FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') IF line != ''] AS lines
    FROM upload_files
),
lines AS (SELECT file_id, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) || ',' AS line FROM files)
SELECT file_id, line_no::INTEGER AS line_no,
    regexp_full_match(line, '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*)?,)*') AS is_closed,
    [
        if(field LIKE '"%',
            replace(regexp_extract(field, '^"((?:[^"]|"")*)"(.*)', 1), '""', '"')
                || regexp_extract(field, '^"((?:[^"]|"")*)"(.*)', 2),
            field)
        FOR field IN regexp_extract_all(line, '("(?:[^"]|"")*"[^,]*|[^,]*),', 1)
    ] AS fields
FROM lines

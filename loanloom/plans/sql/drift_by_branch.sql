WITH sides AS (
    SELECT branch_id AS subject, field_name, whole, value, 1 AS ref, 0 AS cur FROM ({{history_cells}})
    UNION ALL SELECT branch_id, field_name, whole, value, 0, 1 FROM ({{feed_features}})
),
branches AS (
    SELECT subject, sum(ref)::BIGINT AS reference_rows, sum(cur)::BIGINT AS current_rows
    FROM sides WHERE field_name = 'hoehe' AND subject IS NOT NULL
    GROUP BY subject HAVING reference_rows > 0 AND current_rows > 0
)
SELECT subject AS branch_id, reference_rows, current_rows, {{verdict_columns}}
FROM branches LEFT JOIN ({{drift_tests}}) AS tests USING (subject)
GROUP BY subject, reference_rows, current_rows

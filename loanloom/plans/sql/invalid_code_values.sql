SELECT field_name, number AS invalid_value, count(*) AS row_count
FROM ({{history_cells}})
WHERE whole AND number IS NOT NULL AND value IS NULL
GROUP BY ALL

SELECT field_name, count(*) AS row_count,
    count(*) FILTER (trim(coalesce(text, ''), E' \t\r\n') = '') AS blank_count,
    count(*) FILTER (number IS NULL) - blank_count AS not_numeric_count,
    count(*) FILTER (number < low) AS below_count,
    count(*) FILTER (number > high) AS above_count,
    count(*) FILTER (number BETWEEN low AND high AND value IS NULL) AS fraction_count,
    count(value) AS valid_count
FROM ({{history_cells}})
GROUP BY field_name

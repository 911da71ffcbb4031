-- Adds each cell's number and valid value to `raw_cells`.
SELECT *,
    CASE WHEN number >= low AND number <= coalesce(high, number) AND (NOT whole OR number = floor(number))
        THEN number END AS value
FROM (SELECT *, {{number_of_text}} AS number FROM raw_cells)
JOIN ({{field_rules}}) USING (field_name)

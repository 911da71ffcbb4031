WITH fields AS (
    SELECT application_id, if(field_name = 'kredit', 'target_bad', field_name) AS name,
        if(field_name = 'kredit', 1 - value, value) AS x
    FROM ({{history_cells}})
)
SELECT a.name AS field_a, b.name AS field_b, count(a.x + b.x) AS pair_count,
    nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS pearson_r
FROM fields AS a JOIN fields AS b USING (application_id)
GROUP BY ALL

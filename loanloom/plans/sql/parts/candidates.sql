-- The candidate features of the cells in `applied`, with edges and categories from the cells in `learned`.
-- `level` is the discrete value by which mutual information counts a candidate.
WITH cells AS (
    SELECT true AS learns, application_id, target_bad, field_name, whole, value FROM learned
    UNION ALL SELECT false, application_id, target_bad, field_name, whole, value FROM applied
),
pairs AS (
    SELECT learns, application_id, a.target_bad, a.field_name AS a_name, b.field_name AS b_name, a.value AS x, b.value AS y
    FROM cells AS a JOIN cells AS b USING (learns, application_id)
    WHERE NOT a.whole AND NOT b.whole AND a.field_name < b.field_name
),
measures AS (
    SELECT learns, application_id, target_bad, field_name AS feature_name, value FROM cells WHERE NOT whole
    UNION ALL SELECT learns, application_id, target_bad, a_name || '_x_' || b_name, x * y FROM pairs
    UNION ALL SELECT learns, application_id, target_bad, a_name || '_div_' || b_name, if(y = 0, 0, x / y) FROM pairs
),
edge_lists AS (
    SELECT feature_name, list_sort(list_distinct(quantile_cont(value, [0, 0.25, 0.5, 0.75, 1]))) AS edges
    FROM measures WHERE learns GROUP BY feature_name
),
binned AS (
    SELECT *, {{quartile_bin}} AS level FROM measures JOIN edge_lists USING (feature_name) WHERE NOT learns
),
categories AS (
    SELECT *, row_number() OVER (PARTITION BY field_name ORDER BY spelling) - 1 AS code_index,
        count(*) OVER (PARTITION BY field_name) > 10 AS is_one_hot
    FROM (
        SELECT DISTINCT field_name, value AS category, regexp_replace(value::VARCHAR, '\.0$', '') AS spelling
        FROM learned WHERE whole AND value IS NOT NULL
    )
),
encoded AS (
    SELECT application_id, target_bad, applied.field_name AS feature_name, coalesce(code_index, -1) AS code
    FROM applied LEFT JOIN categories ON applied.field_name = categories.field_name AND value = category
    WHERE whole AND applied.field_name NOT IN (SELECT field_name FROM categories WHERE is_one_hot)
    UNION ALL
    SELECT application_id, target_bad, field_name || '_' || spelling, (value IS NOT DISTINCT FROM category)::INTEGER
    FROM applied JOIN categories USING (field_name) WHERE is_one_hot
)
SELECT application_id, target_bad, feature_name, value, level FROM binned
UNION ALL
SELECT application_id, target_bad, feature_name || '_bin', level, level FROM binned WHERE NOT contains(feature_name, '_')
UNION ALL
SELECT application_id, target_bad, feature_name, code, code FROM encoded

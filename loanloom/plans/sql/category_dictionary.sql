SELECT feature_name, code_value,
    (row_number() OVER (PARTITION BY feature_name ORDER BY code_value::VARCHAR) - 1)::INTEGER AS code_index,
    count(*) OVER (PARTITION BY feature_name)::INTEGER AS category_count,
    if(category_count <= 10, 'label', 'one_hot') AS route
FROM (
    SELECT DISTINCT field_name AS feature_name, value::INTEGER AS code_value
    FROM ({{history_cells}}) WHERE whole AND field_name != 'kredit' AND value IS NOT NULL
)

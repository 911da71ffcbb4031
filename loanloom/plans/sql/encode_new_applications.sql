WITH codes AS (
    SELECT application_id, feature_name,
        if(route = 'label',
            [coalesce(max(code_index) FILTER (value = code_value), -1)],
            list((value IS NOT DISTINCT FROM code_value)::INTEGER ORDER BY code_value)) AS elements,
        route = 'label' AND bool_and(value != code_value) AS is_unseen
    FROM ({{feed_features}}) JOIN ({{category_dictionary}}) ON field_name = feature_name
    GROUP BY application_id, feature_name, route
)
SELECT application_id, flatten(list(elements ORDER BY feature_name)) AS encoded,
    coalesce(string_agg(feature_name, ',' ORDER BY feature_name) FILTER (is_unseen), '') AS unseen_features
FROM codes
GROUP BY application_id

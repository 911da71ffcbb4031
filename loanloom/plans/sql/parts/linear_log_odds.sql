-- The log-odds `z` of each `row_key` in `scored_cells` under each stored model.
SELECT model_name, row_key, sum(effect ORDER BY field_name) + coalesce(any_value(intercept), 0) AS z
FROM ({{linear_effects}})
LEFT JOIN (SELECT model_name, sum(weight) AS intercept FROM model_terms WHERE field_name = 'intercept' GROUP BY ALL)
    USING (model_name)
GROUP BY ALL

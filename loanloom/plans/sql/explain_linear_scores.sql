WITH scored_cells AS (SELECT application_id AS row_key, * FROM ({{feed_features}})),
contributions AS (
    SELECT row_key, field_name, coalesce(effect - avg(effect) OVER (PARTITION BY field_name), 0) AS value
    FROM scored_cells LEFT JOIN (FROM ({{linear_effects}}) WHERE model_name = 'best_model') USING (row_key, field_name)
)
SELECT row_key AS application_id,
    (SELECT avg(z) FROM ({{linear_log_odds}}) WHERE model_name = 'best_model') AS base_value,
    {{feature_columns}}
FROM contributions
GROUP BY row_key

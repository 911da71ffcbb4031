WITH scored_cells AS (
    SELECT {'application_id': application_id, 'branch_id': branch_id} AS row_key, * FROM ({{feed_features}})
)
SELECT row_key.application_id, row_key.branch_id, (z > 0)::INTEGER AS prediction,
    1 / (1 + exp(z)) AS prob_class_0, 1 / (1 + exp(-z)) AS prob_class_1,
    (prob_class_1 >= 0.3)::INTEGER AS binary_prediction
FROM ({{linear_log_odds}})
WHERE model_name = 'best_model'

WITH scored_cells AS (
    SELECT {'request_id': request_id, 'item_no': item_no} AS row_key, * FROM ({{request_cells}})
    QUALIFY count(value) OVER (PARTITION BY request_id, item_no) = 9
),
chances AS (SELECT *, 1 / (1 + exp(-z)) AS p FROM ({{linear_log_odds}}) WHERE model_name = 'api_model')
SELECT row_key.request_id, row_key.item_no, (z > 0)::INTEGER AS prediction, round(p, 4) AS probability,
    CASE WHEN p >= 0.8 THEN 'Bajo' WHEN p >= 0.6 THEN 'Medio-Bajo' WHEN p >= 0.4 THEN 'Medio'
        WHEN p >= 0.2 THEN 'Medio-Alto' ELSE 'Alto' END AS risk_level,
    CASE WHEN p >= 0.8 THEN 'approve_standard' WHEN p >= 0.6 THEN 'approve_after_review'
        WHEN z > 0 THEN 'approve_with_collateral' WHEN p < 0.3 THEN 'reject_high_risk'
        ELSE 'reject_moderate_risk' END AS recommendation
FROM chances

WITH models AS (
    SELECT *, average_precision > 0 AND NOT ends_with(model_name, '_optimized') AS may_win FROM ({{evaluate_models}})
)
SELECT evaluation_id, count(*)::INTEGER AS model_count,
    first(model_name ORDER BY round(average_precision, 9) DESC, model_name) FILTER (may_win) AS best_model,
    first(average_precision ORDER BY round(average_precision, 9) DESC, model_name) FILTER (may_win) AS best_average_precision,
    first(model_name ORDER BY round(roc_auc, 9) DESC, model_name) FILTER (roc_auc > 0) AS auc_leader,
    first(roc_auc ORDER BY round(roc_auc, 9) DESC, model_name) FILTER (roc_auc > 0) AS best_roc_auc
FROM models
GROUP BY evaluation_id

WITH scores AS (
    SELECT run_id, max(metric_value) FILTER (metric_name = 'pr_auc') AS pr_auc,
        max(metric_value) FILTER (metric_name = 'roc_auc') AS roc_auc,
        max(metric_value) FILTER (metric_name = 'f1_score') AS f1_score
    FROM ({{latest_run_metrics}}) GROUP BY run_id
)
SELECT experiment_name,
    row_number() OVER (PARTITION BY experiment_name ORDER BY pr_auc DESC NULLS LAST, started_at DESC, run_id)::INTEGER AS rank_no,
    run_id, run_name, [entry.entry_text FOR entry IN params IF entry.entry_name = 'model_name'][-1] AS model_name,
    pr_auc, roc_auc, f1_score
FROM runs LEFT JOIN scores USING (run_id)
WHERE lifecycle_stage = 'active'
QUALIFY rank_no <= 5

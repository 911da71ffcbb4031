SELECT experiment_name, count(*) OVER experiment AS run_count, count(metric_value) OVER experiment AS scored_runs,
    run_id, coalesce(run_name, '') AS run_name, coalesce(metric_value, 0) AS best_value
FROM runs LEFT JOIN (FROM ({{latest_run_metrics}}) WHERE metric_name = 'roc_auc') USING (run_id)
WHERE lifecycle_stage = 'active'
WINDOW experiment AS (PARTITION BY experiment_name)
QUALIFY row_number() OVER (PARTITION BY experiment_name ORDER BY metric_value DESC NULLS LAST, started_at DESC, run_id) = 1

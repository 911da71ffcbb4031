WITH published AS ({{summary_values}})
SELECT rerun.summary_id, model_name, metric_name, baseline_id, baseline.value AS baseline_value,
    rerun.value AS current_value, abs(current_value - baseline_value) AS abs_diff,
    if(baseline_value = 0, 0 * abs_diff, 100 * abs_diff / baseline_value) AS relative_pct,
    coalesce(abs_diff <= if(metric_name = 'training_time', 10, 0.01), false) AS within_tolerance
FROM published AS rerun JOIN published AS baseline USING (baseline_id, model_name, metric_name)
WHERE baseline.summary_id = baseline_id AND rerun.summary_id != baseline_id

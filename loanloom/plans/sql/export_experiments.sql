WITH entries AS (
    SELECT run_id, true AS is_param, unnest(params) AS entry, generate_subscripts(params, 1) AS place FROM runs
    UNION ALL SELECT run_id, false, unnest(run_tags), generate_subscripts(run_tags, 1) FROM runs
),
winners AS (
    FROM entries WHERE entry.entry_name IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY run_id, is_param, entry.entry_name)
),
lists AS (
    SELECT run_id, list(entry ORDER BY entry.entry_name) FILTER (is_param) AS param_list,
        list(entry ORDER BY entry.entry_name) FILTER (NOT is_param) AS tag_list
    FROM winners GROUP BY run_id
),
scores AS (
    SELECT run_id, list({'metric_name': metric_name, 'metric_value': metric_value} ORDER BY metric_name) AS metric_list
    FROM ({{latest_run_metrics}}) GROUP BY run_id
)
SELECT run_id, experiment_name, coalesce(run_name, '') AS run_name, run_status, started_at, ended_at,
    coalesce(metric_list, []) AS metrics, coalesce(param_list, []) AS params, coalesce(tag_list, []) AS run_tags
FROM runs LEFT JOIN lists USING (run_id) LEFT JOIN scores USING (run_id)
WHERE lifecycle_stage = 'active'

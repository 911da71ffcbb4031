WITH facts AS (
    SELECT *,
        [coalesce(json_extract_string(document, '$.data_info.' || fact), '0')::DOUBLE
            FOR fact IN ['output_shape[0]', 'output_shape[1]', 'missing_values', 'duplicates']] AS data_facts,
        [coalesce(json_extract_string(document, '$.feature_info.' || fact), '0')::DOUBLE
            FOR fact IN ['original_features', 'transformed_features', 'selected_features']] AS feature_facts
    FROM ({{readable_summaries}})
),
agreements AS (
    SELECT summary_id, count(*) AS agreeing
    FROM (SELECT summary_id FROM ({{compare_summary_metrics}}) GROUP BY summary_id, model_name HAVING bool_and(within_tolerance))
    GROUP BY summary_id
)
SELECT rerun.summary_id, rerun.study_id, rerun.baseline_id,
    len(list_intersect(rerun.models, baseline.models))::INTEGER AS models_compared,
    (len(list_distinct(rerun.models || baseline.models)) - models_compared)::INTEGER AS models_one_sided,
    coalesce(agreeing, 0)::INTEGER AS models_consistent,
    rerun.data_facts = baseline.data_facts AS data_consistent,
    rerun.feature_facts = baseline.feature_facts AS features_consistent,
    data_consistent AND features_consistent AND models_consistent = models_compared AS reproducible
FROM facts AS rerun
JOIN facts AS baseline ON baseline.summary_id = rerun.baseline_id AND baseline.summary_id != rerun.summary_id
LEFT JOIN agreements ON agreements.summary_id = rerun.summary_id
